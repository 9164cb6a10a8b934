"""Test suite for pricesift. TEST_DATA_DIR points to the folder containing the sample tables at several scales."""

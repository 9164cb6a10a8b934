"""Score raw pages with any saved classifier."""

from pyspark.sql import DataFrame, SparkSession

from pricesift.errors import InputError
from pricesift.functions.text import url_domain
from pricesift.models.store import SHOP_ENCODING, find_model, load_model
from pricesift.models.trees import BoostedRegressor
from pricesift.operators.candidates import extract_numeric_candidates
from pricesift.operators.skew import join_lookup
from pricesift.sources.files import Folder


class PageScorer:
    """Scores pages using a saved classifier and the shop encoding it was trained with, if any."""

    def __init__(self, spark: SparkSession, location: str):
        self.folder = find_model(spark, location)
        self._model = load_model(spark, self.folder)
        if isinstance(self._model, BoostedRegressor):
            raise InputError(
                f"The model at {self.folder} is a regressor and cannot rank candidates."
            )
        self._encoding = None
        if Folder(spark, self.folder).exists(SHOP_ENCODING):
            self._encoding = spark.read.parquet(f"{self.folder}/{SHOP_ENCODING}")

    def score_rows(self, df: DataFrame, shop_key: str = "shop_id") -> DataFrame:
        """Add ``proba`` to training rows or parsed candidates. ``shop_key`` is the join key: ``shop_id`` or ``domain``."""
        if self._encoding is not None:
            df = join_lookup(
                df, self._encoding.select(shop_key, "shop_index").distinct(), [shop_key]
            )
        return self._model.score_candidates(df)

    def score(self, pages_df: DataFrame) -> DataFrame:
        """Extract numeric candidates from ``pages_df`` and add their ``proba``."""
        return self.score_rows(
            extract_numeric_candidates(
                pages_df.withColumn("domain", url_domain("url"))
            ),
            "domain",
        )

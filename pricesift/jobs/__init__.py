"""End-to-end jobs that read from input paths and write to output paths. Each is exposed as a CLI subcommand."""

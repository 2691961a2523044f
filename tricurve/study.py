"""Settings for the study comparing stock prices with encyclopedia article views."""

from datetime import date

from pyspark.sql import DataFrame

from tricurve.calendars import Calendar

# Study period: 1,000 days, padded by the longest regular trading gap plus one day.
CALENDAR = Calendar(date(2020, 12, 31), length=1000, padding=6)
LONGEST_ORDINARY_GAP = 5

# Length of the initial training window used for search and fitting. Later days are held out for testing.
TRAINING_DAYS = 800

# Substring of a stock's name that identifies the studied market, and the number of series selected per kind.
MARKET = "Nordamerika_USA-S-P"
CHOSEN_SERIES = 1000

# Cosine similarity thresholds: default, strict, and tuned per combiner.
THRESHOLD = 0.994
STRICT_THRESHOLD = 0.997
TUNED_THRESHOLDS = {"avg": 0.9946, "min": 0.9974, "max": 0.993555}

# Margin by which a pair must outscore each of its articles alone for a match to be attributed to the pair.
PAIR_GAIN = 0.005


def as_matches(triples: DataFrame) -> DataFrame:
    """Rename the columns of scored triples to the study's output schema."""
    column_mapping = {
        "target": "stock",
        "key1": "y1_article",
        "key2": "y2_article",
        "score": "cos_sim",
    }
    return triples.withColumnsRenamed(column_mapping)

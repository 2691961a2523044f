"""The step-indexed calendar used to align and compare series."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Calendar:
    """A calendar of steps ``1..length``, ``stride`` days apart, that ends (or starts) on ``anchor``.

    ``padding`` extra steps are added on each side. They are excluded from the final series, but a value observed
    there lets a gap at the boundary be interpolated instead of forward- or backward-filled.
    """

    anchor: date
    length: int = 1000
    padding: int = 6
    stride: int = 1
    anchor_is_end: bool = True

    def __post_init__(self) -> None:
        if self.length < 1 or self.stride < 1 or self.padding < 0:
            raise ValueError(
                f"length and stride must be positive and padding not negative: {self}"
            )

    @property
    def first_step(self) -> int:
        """The first step, including padding."""
        return 1 - self.padding

    @property
    def last_step(self) -> int:
        """The last step, including padding."""
        return self.length + self.padding

    def day(self, step: int) -> date:
        """Return the date of a single step."""
        anchor_step = self.length if self.anchor_is_end else 1
        return self.anchor + timedelta(days=(step - anchor_step) * self.stride)

    def day_of(self, step: Column) -> Column:
        """Convert a step column to dates."""
        return F.date_add(F.lit(self.day(0)), (step * self.stride).cast("int"))

    def step_of(self, day: Column) -> Column:
        """Convert a date column to steps. Dates between two steps or outside the padded range become null."""
        offset = F.datediff(day, F.lit(self.day(0)))
        return F.when(
            self.covers(day, padded=True) & (offset % self.stride == 0),
            (offset / self.stride).cast("int"),
        )

    def covers(self, day: Column, padded: bool = False) -> Column:
        """Check whether a date falls within steps ``1..length``, extended by the padding if ``padded`` is true."""
        first, last = (self.first_step, self.last_step) if padded else (1, self.length)
        return day.between(self.day(first), self.day(last))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one ``(step, day)`` row per step, including padding."""
        steps_df = spark.range(self.first_step, self.last_step + 1).select(
            F.col("id").cast("int").alias("step")
        )
        return steps_df.withColumn("day", self.day_of(F.col("step")))

"""Post-load data quality checks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.analytics.quality import compute_all_checks
from larder.errors import QualityError
from larder.runtime import materialize


def run_checks(silver: DataFrame, today: date) -> DataFrame:
    """Run the seven quality checks on a stored silver table and return their metrics.

    Six checks are for manual review. Duplicate keys would corrupt the next merge, so they
    raise a ``QualityError`` with the metrics attached as ``report``.
    """
    report = materialize(compute_all_checks(silver, today))
    duplicate_count = int(
        report.filter(F.col("metric") == "duplicate_keys").first().value
    )
    if duplicate_count:
        raise QualityError(
            f"Check 2 failed: {duplicate_count} recall numbers are not unique", report
        )
    return report

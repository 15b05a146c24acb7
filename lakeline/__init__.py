"""A customer data lake on PySpark: medallion ETL, CDC, data quality and access control."""

from lakeline.plans.analytics import average_age, most_updated
from lakeline.plans.layers import to_bronze, to_silver
from lakeline.plans.quality import quality_metrics, quality_report
from lakeline.schema import CUSTOMER
from lakeline.sources.csv_files import read_csv

__all__ = [
    "CUSTOMER",
    "average_age",
    "most_updated",
    "quality_metrics",
    "quality_report",
    "read_csv",
    "to_bronze",
    "to_silver",
]
__version__ = "0.1.0"

"""CSV ingestion queries over a data directory. The raw files are archived in its ``invoice_export`` table."""

from pyspark.sql import DataFrame, SparkSession
from lapsewatch.sources.database import ScoreDatabase
from lapsewatch.sources.datasets import OutputFolder
from lapsewatch.sources.tables import read_table

"""Input tables shared by the queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from tillbook.operators.imputation import MedianFills
from tillbook.plans import cleaning, reports
from tillbook.plans.enrichment import clean_catalogue
from tillbook.sources.scratch import materialize, new_scratch_path
from tillbook.sources.stored import VersionedTable
from tillbook.sources.tables import read_table


class Shop:
    """One shop's raw and cleaned tables. Derived tables are built lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    @cached_property
    def customer_versions(self) -> DataFrame:
        """Every exported customer row, standardised."""
        return cleaning.standardize_customers(self.raw("raw_customers"))

    @cached_property
    def customers(self) -> DataFrame:
        """The latest version of each customer."""
        return cleaning.latest_customers(self.customer_versions)

    def customers_with(self, *columns: str) -> DataFrame:
        """Select each customer's ID and latest ``columns``, pruning early to cut I/O and shuffle."""
        required_columns = dict.fromkeys(
            ["customer_id", "signup_date", "row_order", *columns]
        )
        latest = cleaning.latest_customers(
            self.customer_versions.select(*required_columns)
        )
        return latest.select("customer_id", *columns)

    @cached_property
    def catalogue(self) -> DataFrame:
        return clean_catalogue(self.raw("raw_products"))

    @cached_property
    def stated_orders(self) -> DataFrame:
        """Cleaned orders before imputation. Saves a pass when imputed amounts are not needed."""
        return cleaning.stated_orders(self.raw("raw_orders"))

    @cached_property
    def fills(self) -> MedianFills:
        """The medians used to impute missing amounts. Computing them triggers Spark jobs."""
        return cleaning.compute_amount_medians(self.stated_orders)

    @cached_property
    def orders(self) -> DataFrame:
        """Cleaned orders with missing amounts imputed."""
        return self.fills.apply(self.stated_orders, "amount")

    @cached_property
    def customer_summary(self) -> DataFrame:
        return reports.customer_summary(self.orders, self.catalogue)

    @cached_property
    def ranking_summary(self) -> DataFrame:
        """The customer summary's ranking columns, materialized because they are read repeatedly."""
        return materialize(
            self.customer_summary.select(*reports.RANKING_COLUMNS), "ranking"
        )

    @cached_property
    def customer_spend(self) -> DataFrame:
        return reports.customer_spend(
            self.customer_summary, self.customers_with("name", "region")
        )


def resolve_job_folder(spark: SparkSession, state_dir: str, job_name: str) -> str:
    """Return the job's table folder under ``state_dir``, or a new scratch path if it is unset."""
    return f"{state_dir}/{job_name}" if state_dir else new_scratch_path(spark, job_name)


def get_job_table(spark: SparkSession, state_dir: str, name: str) -> VersionedTable:
    """Return the versioned table at the path given by :func:`resolve_job_folder`."""
    return VersionedTable(spark, resolve_job_folder(spark, state_dir, name))


def cast_output_types(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double and integer columns to bigint."""
    target_types = {DecimalType: "double", IntegerType: "bigint"}
    return df.withColumns(
        {
            field.name: F.col(field.name).cast(target_types[type(field.dataType)])
            for field in df.schema
            if type(field.dataType) in target_types
        }
    )

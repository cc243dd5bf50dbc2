"""The serving copy: the subset of tables used by reports, stored separately from the warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from creaseline.sources.catalog import unqualified_name
from creaseline.sources.lake import Lake

SERVED_TABLES = (
    "gold.fact_matches",
    "gold.upcoming_fixtures",
    "gold.dim_teams",
    "gold.dim_venues",
    "features.match_set",
)


def export_tables(tables: Mapping[str, DataFrame], serving_lake: Lake) -> None:
    """Atomically replace the entire contents of `serving_lake` with `tables`.

    The serving copy is a standalone lake, so `Lake.sql` can run the same queries against it as
    against the warehouse.
    """
    with serving_lake.transaction() as txn:
        for name in serving_lake.tables():
            txn.drop(name)
        txn.replace_together(tables)


def run_report_query(spark: SparkSession, root: str, query: str) -> DataFrame:
    """Run report SQL against the latest tables in the warehouse or serving copy at `root`.

    Table names are qualified by layer, e.g. `gold.fact_matches`. Raises if the lake is missing.
    """
    return Lake.existing(spark, root).sql(query)


def profile_tables(lake: Lake) -> DataFrame:
    """Count total rows and rows with a null in any column for each table in `lake`."""

    def build_profile_sql(table: str) -> str:
        name = unqualified_name(table)
        columns = ", ".join(lake.read(table).columns)
        return f"""
            SELECT '{name}' AS table_name, count(*) AS row_count,
                   count(*) - count({columns}) AS rows_with_null
            FROM {name}
        """

    return lake.sql("UNION ALL".join(map(build_profile_sql, lake.tables())))

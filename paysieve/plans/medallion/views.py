"""The silver and gold layers as catalog views.

A catalog can only store a view as SQL text, so the rules are duplicated in the Spark SQL files under
``view_definitions``. Tests verify that the views return the same rows as the DataFrame jobs.
"""

from functools import partial
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.rules import MAX_AMOUNT
from paysieve.operators.frames import union_all
from paysieve.plans.medallion import gold
from paysieve.runtime.parallel import run_concurrently, map_concurrently
from paysieve.runtime.session import configure
from paysieve.schemas import APP_EVENTS, ENTITIES, TRANSACTIONS, USERS, Entity
from paysieve.sources.catalog import CatalogSchema
from paysieve.sources.tables import table_path

SILVER_VIEWS = tuple(entity.silver for entity in ENTITIES)
GOLD_VIEWS = (gold.TOTAL_VOLUME, gold.DAILY_ACTIVE_USERS, gold.AVG_TRANSACTION_SIZE)


def publish_layer_views(
    spark: SparkSession, data_dir: str, *, namespace: str = "payments"
) -> DataFrame:
    """Register the bronze tables in a catalog namespace and create the silver and gold views over them.

    The gold views are also created in the current schema, so dashboards can query them by unqualified name. Views
    store no data and reflect changes to bronze; publishing is idempotent. Returns one row per view, with the column
    names and row count obtained by querying it.
    """
    target_schema = CatalogSchema(configure(spark), namespace)

    def register_bronze_table(entity: Entity) -> None:
        target_schema.follow_files(
            entity.bronze, table_path(data_dir, entity.bronze), entity.schema
        )

    def create_view(name: str) -> None:
        target_schema.create_view(name, _render_view_sql(name, namespace))

    def describe(name: str) -> DataFrame:
        return _describe_view(target_schema.read(name), name, qualified=True)

    def create_alias(name: str) -> DataFrame:
        # A temp view left by an earlier gold job would shadow the new view.
        spark.catalog.dropTempView(name)
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {target_schema.qualify(name)}"
        )
        return _describe_view(spark.table(name), name, qualified=False)

    # Resolving a view triggers a listing of the bronze files, so independent views are processed concurrently.
    map_concurrently(spark, register_bronze_table, ENTITIES)
    for view_names in (
        [USERS.silver],
        [TRANSACTIONS.silver, APP_EVENTS.silver],
        GOLD_VIEWS,
    ):
        map_concurrently(spark, create_view, view_names)
    describe_tasks = [partial(describe, name) for name in SILVER_VIEWS + GOLD_VIEWS]
    return union_all(
        run_concurrently(
            spark,
            *describe_tasks,
            *(partial(create_alias, name) for name in GOLD_VIEWS),
        )
    )


def _render_view_sql(name: str, namespace: str) -> str:
    template = (files(__package__) / "view_definitions" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return template.format(namespace=f"`{namespace}`", max_amount=MAX_AMOUNT)


def _describe_view(view: DataFrame, name: str, qualified: bool) -> DataFrame:
    return view.select(
        F.lit(name).alias("view_name"),
        F.lit(qualified).alias("qualified"),
        F.lit(",".join(view.columns)).alias("column_names"),
        F.count("*").alias("row_count"),
    )

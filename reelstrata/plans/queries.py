"""Entry points for warehouse tables and builds, using an input folder as the bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from reelstrata.plans import bronze, exports, gold, silver
from reelstrata.plans.catalogue import BronzeCatalogue
from reelstrata.plans.layers import GOLD, SILVER, preview
from reelstrata.plans.refresh import refresh
from reelstrata.session import partitions_for
from reelstrata.sources.tables import TableFolder, Tables
from reelstrata.sources.warehouse import Warehouse


def create_empty_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create an empty scratch warehouse with a bucket count sized for `title_basics`."""
    return Warehouse.scratch(
        spark, partitions_for(TableFolder(spark, folder)["title_basics"])
    )


def create_bronze_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a scratch warehouse that uses the folder's four dumps as its bronze layer."""
    warehouse = create_empty_warehouse(spark, folder)
    bronze.adopt(warehouse, TableFolder(spark, folder))
    return warehouse


def create_full_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a scratch warehouse and build silver and gold from the folder's dumps."""
    warehouse = create_bronze_warehouse(spark, folder)
    refresh(warehouse, layers=(SILVER, GOLD))
    return warehouse


def build_gold_tables(spark: SparkSession, folder: str) -> Tables:
    """Build a scratch warehouse from the folder's dumps and return its gold tables by name."""
    return GOLD.read(create_full_warehouse(spark, folder))


def build_cleaned_tables(spark: SparkSession, folder: str) -> Tables:
    """Build silver `movies` and `ratings` from the folder's dumps without writing them."""
    return {
        "movies": silver_movies(spark, folder),
        "ratings": silver_ratings(spark, folder),
    }


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five silver tables and return their row and key counts."""
    return SILVER.sizes(silver.build(create_bronze_warehouse(spark, folder)))


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star schema from a stored silver layer and return its row and key counts."""
    return GOLD.sizes(build_gold_tables(spark, folder))


def warehouse_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return five arbitrary rows per silver and gold table as a sanity check after a refresh."""
    return preview(create_full_warehouse(spark, folder), (SILVER, GOLD))


def silver_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per film that passes the year and runtime range checks."""
    return silver.movies(TableFolder(spark, folder)["title_basics"])


def silver_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed, in-range rating per title, regardless of title type."""
    return silver.ratings(TableFolder(spark, folder)["title_ratings"])


def silver_genre_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the film-genre bridge table."""
    return silver.genre_bridge(silver_movies(spark, folder))


def silver_director_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the film-director bridge table."""
    crew = TableFolder(spark, folder)["title_crew"]
    return silver.build_director_bridge(crew, silver_movies(spark, folder))


def silver_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return one name per person."""
    return silver.names(TableFolder(spark, folder)["name_basics"])


def gold_dim_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Build the film dimension, including each film's decade."""
    return gold.dim_movie(silver_movies(spark, folder))


def gold_dim_director(spark: SparkSession, folder: str) -> DataFrame:
    """Build the director dimension: one row per film director, with a name where available."""
    return gold.dim_director(
        silver_director_bridge(spark, folder), silver_names(spark, folder)
    )


def gold_fact_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ratings fact table, with the rating and vote count of each rated film."""
    return gold.build_fact_ratings(
        silver_ratings(spark, folder), silver_movies(spark, folder)
    )


def film_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalize the star schema to one row per film and write it partitioned by decade."""
    return exports.publish_wide_films(
        BronzeCatalogue.at(spark, folder), Warehouse.scratch(spark)
    )


def film_chart_export(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all rated films globally and write the result as sorted files."""
    return exports.publish_chart(
        BronzeCatalogue.at(spark, folder), Warehouse.scratch(spark)
    )

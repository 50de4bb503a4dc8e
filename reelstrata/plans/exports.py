"""Denormalized export tables that can be queried without joining the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from reelstrata.operators.joins import lookup
from reelstrata.operators.ranks import cumulative_counts, value_counts
from reelstrata.operators.running import with_global_row_number
from reelstrata.plans.catalogue import Catalogue
from reelstrata.sources.warehouse import Warehouse

LAYER = "exports"


def wide_films(catalogue: Catalogue) -> DataFrame:
    """Return one row per film with its rating, genres and director names."""
    name = col("primary_name")
    # Each collected list holds only the names needed for one film's `director_names` field.
    sorted_directors = sort_array(
        collect_list(when(name.isNotNull(), struct("nconst", name)))
    )
    credits = catalogue.per_director(catalogue.films.select("tconst"))
    directors = (
        lookup(credits, catalogue.names, "nconst", "left")
        .groupBy("tconst")
        .agg(
            count("*").alias("n_directors"),
            sorted_directors["primary_name"].alias("names"),
        )
    )
    return (
        catalogue.films.join(catalogue.ratings, "tconst", "left")
        .join(directors, "tconst", "left")
        .select(
            "tconst",
            "primary_title",
            "start_year",
            "decade",
            "runtime_minutes",
            "average_rating",
            "num_votes",
            array_join(sort_array("genres"), ",").alias("genres"),
            coalesce("n_directors", lit(0)).alias("n_directors"),
            when(size("names") > 0, array_join("names", "; ")).alias("director_names"),
        )
    )


def publish_wide_films(catalogue: Catalogue, warehouse: Warehouse) -> DataFrame:
    """Write `wide_films` to `exports.wide_films`, partitioned by decade for partition pruning."""
    # Rebalancing splits large decades across files and avoids many small files for sparse ones.
    df = wide_films(catalogue).hint("rebalance", "decade")
    return warehouse.replace(LAYER, "wide_films", df, partition_by="decade").select(
        df.columns
    )


def build_chart(catalogue: Catalogue) -> DataFrame:
    """Rank rated films best first. `chart_position` is unique; ties share a `rating_rank`."""
    films = catalogue.rated.select(
        "tconst", "primary_title", "average_rating", "num_votes"
    )
    n_higher = col("n_total") - col("n_before") - col("n")
    ranks = cumulative_counts(
        value_counts(films, [], "average_rating"), [], "average_rating"
    )
    ranks = ranks.select("average_rating", (n_higher + 1).alias("rating_rank"))
    ranked = lookup(films, ranks, "average_rating")
    order_by = [desc("average_rating"), desc("num_votes"), "tconst"]
    return with_global_row_number(ranked, order_by, "chart_position").select(
        "chart_position", "rating_rank", *films.columns
    )


def publish_chart(catalogue: Catalogue, warehouse: Warehouse) -> DataFrame:
    """Replace `exports.film_chart` with the `build_chart` output. File names follow chart order."""
    return warehouse.replace(LAYER, "film_chart", build_chart(catalogue))

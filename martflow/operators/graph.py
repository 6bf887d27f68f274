"""One-hop property-graph aggregates over node and edge tables.

``vertices``: ``id``, ``label`` and properties (``name``, ``title``, ``released`` ...).
``edges``: ``src``, ``dst``, ``type``. Every pattern here is one hop, so joins suffice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions import sorted_with_repeats


def movies(vertices: DataFrame) -> DataFrame:
    return vertices.where(F.col("label") == "Movie")


def extreme_titles(vertices: DataFrame) -> DataFrame:
    """All titles from the earliest and from the latest release year (two rows, titles sorted with repeats)."""
    m = movies(vertices).where(F.col("released").isNotNull())
    bounds = m.agg(F.min("released").alias("lo"), F.max("released").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    freq = m.groupBy("released", "title").agg(F.count(F.lit(1)).alias("n")).where(F.col("title").isNotNull())
    out = []
    for which, year in (("earliest", lo), ("latest", hi)):
        out.append(
            freq.where(F.col("released") == year)
            .groupBy("released")
            .agg(sorted_with_repeats("title", "n").alias("titles"))
            .select(F.lit(which).alias("which"), F.col("released").cast("int").alias("year"), "titles")
        )
    return reduce(lambda a, b: a.unionByName(b), out)


def acted_in(vertices: DataFrame, edges: DataFrame, edge_type: str = "ACTED_IN") -> DataFrame:
    """Edges of ``edge_type`` from a Person to a Movie node."""
    people = vertices.where(F.col("label") == "Person").select(F.col("id").alias("src"))
    films = movies(vertices).select(F.col("id").alias("dst"))
    return (
        edges.where(F.col("type") == edge_type)
        .join(people, "src", "left_semi")
        .join(films, "dst", "left_semi")
    )


def average_in_degree(vertices: DataFrame, edges: DataFrame, edge_type: str = "ACTED_IN") -> DataFrame:
    """Mean number of incoming ``edge_type`` edges over movies that have any."""
    per_movie = acted_in(vertices, edges, edge_type).groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    return per_movie.agg(F.avg("n").alias("avg_actors"))


def nodes_per_year(vertices: DataFrame) -> DataFrame:
    """Non-null movie titles per release year, ascending."""
    return (
        movies(vertices)
        .groupBy(F.col("released").cast("int").alias("year"))
        .agg(F.count("title").cast("bigint").alias("movie_count"))
        .orderBy("year")
    )


def longest_span(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """The person node with the widest gap between first and last release (ties by id)."""
    released = movies(vertices).select(F.col("id").alias("dst"), "released")
    spans = (
        acted_in(vertices, edges)
        .join(released, "dst")
        .groupBy("src")
        .agg((F.max("released") - F.min("released")).cast("int").alias("span"))
    )
    names = vertices.where(F.col("label") == "Person").select(F.col("id").alias("src"), "name")
    return (
        spans.join(names, "src")
        .orderBy(F.desc("span"), F.asc("src"))
        .limit(1)
        .select(F.col("src").alias("person_id"), "name", "span")
    )


def append_nodes(vertices: DataFrame, rows: DataFrame, label: str) -> DataFrame:
    """Node table with ``rows`` added as ``label`` nodes; properties missing on either side become NULL."""
    return vertices.unionByName(rows.withColumn("label", F.lit(label)), allowMissingColumns=True)


def nodes_as_rows(vertices: DataFrame, label: str, columns: list[str]) -> DataFrame:
    """Properties of the ``label`` nodes as a relational table."""
    return vertices.where(F.col("label") == label).select(*columns)

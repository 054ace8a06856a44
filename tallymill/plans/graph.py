"""Reports on the structure of the full link graph."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.graph import components, cores, paths, scores, triangles
from tallymill.plans.folder import DataFolder


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank to within 1%."""
    return scores.page_rank(DataFolder(spark, data_dir).adjacency)


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's hub and authority scores."""
    return scores.hubs_and_authorities(DataFolder(spark, data_dir).adjacency)


def approx_page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many pages can reach each page within three hops."""
    return scores.approx_page_reach(DataFolder(spark, data_dir).adjacency)


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's weakly connected component."""
    return components.link_components(DataFolder(spark, data_dir).adjacency)


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components and flag those with no outgoing links."""
    return components.strong_components(DataFolder(spark, data_dir).adjacency)


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect page communities to use as candidate leagues."""
    return components.link_communities(DataFolder(spark, data_dir).adjacency)


def league_click_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's shortest-path distance, in hops, from the nearest league page."""
    data = DataFolder(spark, data_dir)
    return paths.click_distance(data.adjacency, data.league)


def orphan_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that iterative orphan deletion would remove, and the iteration for each."""
    return paths.orphan_cascade(DataFolder(spark, data_dir).adjacency)


def page_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each page's local clustering by counting the triangles it forms with its neighbours."""
    return triangles.page_triangles(DataFolder(spark, data_dir).adjacency)


def link_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's level in the k-core decomposition of the link graph."""
    return cores.link_core(DataFolder(spark, data_dir).adjacency)

"""Streaming jobs for link lines and recrawled pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or

from tallymill.links import recrawl
from tallymill.links.adjacency import link_edges, parse_adjacency
from tallymill.links.popularity import in_degree, league_in_links, page_flags
from tallymill.operators.ranking import rank_below
from tallymill.operators.screening import filter_by_keys
from tallymill.sources.batch_table import BatchTable
from tallymill.sources.scratch import materialize
from tallymill.sources.text import parse_list
from tallymill.streaming.base import StreamJob

_IN_LINKS_SCHEMA = "page bigint, in_links bigint"


class OrphanPagesStream(StreamJob):
    """Maintain the list of orphan pages, deleting a page as soon as it gains an in-link.

    The streaming state retains every link target, because that page's own line may arrive much later.
    """

    source = "link_lines"
    formats = ("parquet", "text")
    output_mode = "update"

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self._orphans = BatchTable(
            spark,
            f"{store}/orphans",
            "page bigint, has_inlink boolean",
            lambda flags: flags.groupBy("page").agg(
                bool_or("has_inlink").alias("has_inlink")
            ),
            live="NOT has_inlink",
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return page_flags(parse_adjacency(lines))

    def save(self, batch_df: DataFrame, batch_id: int) -> bool:
        return self._orphans.add(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._orphans.read().select("page")


class LeagueRankStream(StreamJob):
    """Publish the league's ranking after every batch.

    The published ranking includes each page's in-link count, so the job needs no other state.
    """

    source = "link_lines"
    formats = ("parquet", "text")

    def __init__(self, spark: SparkSession, store: str, *, league_lines: DataFrame):
        super().__init__(spark, store)
        self._members = materialize(
            parse_list(league_lines, "page", "bigint").distinct()
        )
        self._ranking = BatchTable(
            spark, f"{store}/ranking", f"{_IN_LINKS_SCHEMA}, league_rank bigint"
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return parse_adjacency(lines)

    def save(self, batch_df: DataFrame, batch_id: int) -> bool:
        counts = (
            self.result()
            .drop("league_rank")
            .union(league_in_links(batch_df, self._members))
        )
        ranking = rank_below(
            recrawl.net_in_links(counts), "in_links", name="league_rank"
        )
        return self._ranking.publish(batch_id, ranking)

    def result(self) -> DataFrame:
        return self._ranking.read()


class RecrawlInLinksStream(StreamJob):
    """Maintain each page's in-link count, handling late, duplicate and out-of-order recrawls.

    Links are stored sorted by source page, so a batch reads only the ranges containing its sources.
    Each batch writes its changes to the counts as deltas.
    """

    source = "recrawl_lines"

    def __init__(
        self, spark: SparkSession, store: str, *, link_lines: DataFrame | None = None
    ):
        super().__init__(spark, store)
        self._links = recrawl.link_table(spark, store)
        self._counts = BatchTable(
            spark, f"{store}/in_links", _IN_LINKS_SCHEMA, recrawl.net_in_links
        )
        if link_lines is not None:
            initial_crawl = parse_adjacency(link_lines)
            self._counts.add("crawl", in_degree(link_edges(initial_crawl), "in_links"))
            self._links.publish("crawl", recrawl.crawled_rows(initial_crawl))
        elif not self._links.has("crawl"):
            raise ValueError("a new store needs the link lines of the first crawl")

    def transform(self, lines: DataFrame) -> DataFrame:
        return recrawl.fetched_rows(parse_adjacency(lines))

    def save(self, batch_df: DataFrame, batch_id: int) -> bool:
        fetched_links = materialize(batch_df)
        previous_links = materialize(
            self._links.read(lambda links: filter_by_keys(links, fetched_links, "src"))
        )
        updated_links = recrawl.current_rows(previous_links.unionByName(fetched_links))
        # Commit counts first: if the job fails between commits, the stored links still show what to retract.
        self._counts.add(
            batch_id, recrawl.in_link_deltas(previous_links, updated_links)
        )
        return self._links.add(batch_id, fetched_links)

    def result(self) -> DataFrame:
        return self._counts.read()

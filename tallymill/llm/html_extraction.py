"""Extract the main text of web pages by classifying blocks with a conditional random field (CRF)."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tallymill.llm.crf import ChainModel, Position
from tallymill.llm.html_blocks import (
    CONTENT_REGIONS,
    Block,
    block_features,
    follows_sibling,
    leaf_blocks,
)
from tallymill.llm.html_layouts import is_main_text, generate_synthetic_pages
from tallymill.llm.rows import bounded_sample
from tallymill.llm.text import coalesce_empty, apply_text_udf

_CHAIN_SCHEMA = (
    "array<struct<features: array<string>, follows_sibling: boolean, is_main: boolean>>"
)


def fit_extractor(
    pages: DataFrame, max_pages: int = 300, layouts: int = 600, seed: int = 42
) -> ChainModel:
    """Fit the model on a seeded sample of at most ``max_pages`` pages plus ``layouts`` synthetic pages.

    ``pages`` has ``html`` and ``main_text``, the ground-truth blocks joined by newlines. A page with
    null ``main_text`` is labelled from its markup if it has an article region, and skipped otherwise.
    """
    sample_key = xxhash64(lit(seed), "html", "main_text").alias("ticket")
    sample = bounded_sample(pages.select(sample_key, "html", "main_text"), max_pages)
    labelled = sample.select(
        "ticket",
        apply_text_udf(
            _build_labelled_chain,
            _CHAIN_SCHEMA,
            coalesce_empty("html"),
            col("main_text"),
        ),
    )
    chains = [chain for _, chain in sorted(labelled.collect())]
    for blocks in map(leaf_blocks, generate_synthetic_pages(layouts, seed)):
        chains.append(
            _build_chain(blocks, [is_main_text(block.text) for block in blocks])
        )
    if not any(chains):
        raise ValueError("there is no labelled page to learn from")
    return ChainModel.fit(chains)


def extract_main_text(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """Add a ``text`` column containing the article blocks of ``html``, joined by newlines.

    If no model is given, one is first fitted using labels inferred from the markup. Null or empty HTML
    and pages without an article yield an empty string. Malformed markup is parsed on a best-effort basis.
    Rows are processed independently, without a shuffle.
    """
    model = model or fit_extractor(
        pages.select("html", lit(None).cast("string").alias("main_text"))
    )
    return pages.withColumn(
        "text",
        apply_text_udf(
            partial(_predict_main_text, model=model), "string", coalesce_empty("html")
        ),
    )


def _predict_main_text(html: bytes, model: ChainModel) -> str:
    blocks = leaf_blocks(html.decode("utf-8-sig", errors="replace"))
    labels = model.decode(block_features(blocks), follows_sibling(blocks))
    return "\n".join(block.text for block, is_main in zip(blocks, labels) if is_main)


def _build_chain(blocks: list[Block], labels: list[bool]) -> list[Position]:
    return list(zip(block_features(blocks), follows_sibling(blocks), labels))


def _build_labelled_chain(html: bytes, main_text: str | None) -> list[Position]:
    blocks = leaf_blocks(html.decode("utf-8-sig", errors="replace"))
    if main_text is not None:
        main_lines = set(main_text.split("\n"))
        return _build_chain(blocks, [block.text in main_lines for block in blocks])
    labels = [
        {"article"} <= block.element.regions <= CONTENT_REGIONS for block in blocks
    ]
    return _build_chain(blocks, labels) if any(labels) else []

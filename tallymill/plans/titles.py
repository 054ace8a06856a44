"""Reports on the words in titles and documents."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import loads, merges
from tallymill.jobs import titles as jobs
from tallymill.jobs.pages import write_autocomplete
from tallymill.plans.folder import DataFolder, text_output
from tallymill.sources.scratch import materialize, scratch_path
from tallymill.sources.text import read_tsv
from tallymill.titles import pages, phrases, search, vocabulary, words


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each title word using the built-in delimiters and stop words."""
    output_path = scratch_path(spark, "word_count")
    jobs.word_count(
        spark, DataFolder(spark, data_dir).as_text("title_lines"), output_path
    )
    return read_tsv(spark, output_path, word="string", cnt="bigint")


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent title words using the data folder's delimiters and stop words."""
    titles_path, delimiters_path, stop_words_path = DataFolder(
        spark, data_dir
    ).as_texts("title_lines", "delimiter_lines", "stop_words")
    output_path = scratch_path(spark, "top_words")
    jobs.top_words(
        spark,
        titles_path,
        output_path,
        delimiters=delimiters_path,
        stop_words=stop_words_path,
    )
    return read_tsv(spark, output_path, word="string", cnt="bigint")


def top_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the top ten word counts using the data folder's delimiters but not its stop words."""
    titles_path, delimiters_path = DataFolder(spark, data_dir).as_texts(
        "title_lines", "delimiter_lines"
    )
    output_path = scratch_path(spark, "top_word_stats")
    jobs.top_word_stats(spark, titles_path, output_path, delimiters=delimiters_path)
    return read_tsv(spark, output_path, stat="string", value="bigint")


def top_words_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in the count files from previous runs."""
    output_path = text_output(spark, "top_words_from_counts")
    jobs.top_words_from_counts(
        spark, DataFolder(spark, data_dir).as_text("count_lines"), output_path
    )
    return read_tsv(spark, output_path, word="string", cnt="bigint")


def vocabulary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute integer summary statistics of all title word counts."""
    folder = DataFolder(spark, data_dir)
    return vocabulary.vocabulary_stats(
        words.word_count(folder.titles, folder.word_rules())
    )


def sorted_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sorted dictionary and return each title word with its count and position."""
    folder = DataFolder(spark, data_dir)
    counts_df = materialize(words.word_count(folder.titles, folder.word_rules()))
    jobs.write_dictionary(counts_df, scratch_path(spark, "sorted_vocabulary"))
    return vocabulary.number_words(counts_df)


def word_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the title word counts with the existing count files and return the running totals."""
    folder = DataFolder(spark, data_dir)
    store_path = scratch_path(spark, "word_count_merge")
    merges.merge_count_files(
        spark, folder.as_text("count_lines"), store_path, batch="counts"
    )
    return merges.merge_titles(
        folder.titles, store_path, batch="titles", **folder.word_lists
    )


def word_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of tokens retained at each minimum word frequency threshold."""
    folder = DataFolder(spark, data_dir)
    return vocabulary.word_coverage(
        words.word_count(folder.titles, folder.word_rules())
    )


def stop_word_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the document frequency of each stop word and of common words missing from the list."""
    folder = DataFolder(spark, data_dir)
    delimiters = words.WordRules.from_lists(folder.table("delimiter_lines")).delimiters
    return vocabulary.stop_word_review(
        folder.titles, delimiters, folder.table("stop_words")
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for the words that make up at least 0.1% of all title words."""
    folder = DataFolder(spark, data_dir)
    return vocabulary.approx_frequent_words(folder.titles, folder.word_rules())


def title_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from title words to pages, in blocks of up to 1,000 pages."""
    folder = DataFolder(spark, data_dir)
    return loads.write_word_index(
        folder.titles, scratch_path(spark, "word_index"), **folder.word_lists
    )


def title_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams that occur at least five times, with their lift."""
    folder = DataFolder(spark, data_dir)
    return phrases.title_phrases(folder.titles, folder.word_rules())


def word_link_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page in-link counts by title word."""
    folder = DataFolder(spark, data_dir)
    return pages.word_link_popularity(
        folder.titles, folder.adjacency, folder.word_rules()
    )


def document_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent document words per language."""
    documents_df = DataFolder(spark, data_dir).table("documents")
    return words.top_words_by(documents_df.withColumnRenamed("text", "line"), "lang")


def title_autocomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages by in-degree for each title prefix."""
    folder = DataFolder(spark, data_dir)
    output_path = scratch_path(spark, "autocomplete")
    delimiters_df = folder.table("delimiter_lines")
    return write_autocomplete(
        folder.titles,
        folder.table("link_lines"),
        output_path,
        delimiter_lines=delimiters_df,
    )


def orphan_adopters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest link sources for each orphan: the top five pages with in-links by title similarity."""
    folder = DataFolder(spark, data_dir)
    return search.orphan_adopters(folder.titles, folder.adjacency, folder.word_rules())

"""Indexing and search workloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyworks.functions.text import words
from tallyworks.index import (
    keywords,
    postings,
    rendering,
    search,
    semantics,
    suggestions,
)
from tallyworks.index.manifest import build_file_manifest
from tallyworks.index.saved import FileIndex, SearchIndex, WordTable
from tallyworks.index.similarity import most_similar
from tallyworks.index.tokens import (
    explode_lines,
    tokenize_lines,
    explode_words,
    tokenize_files,
    filter_visible_files,
)
from tallyworks.index.topics import TopicModel
from tallyworks.operators.placement import ensure_min_parallelism
from tallyworks.plans.index.trees import write_file_tree
from tallyworks.sources.datasets import read_dataset
from tallyworks.streaming.index import IndexStream
from tallyworks.streaming.replay import replay_table
from tallyworks.workspace import materialize, save_and_read, new_scratch_path


def index_whole_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text index with term frequencies from many small files, reading each file whole."""
    input_dir = write_file_tree(spark, data_dir)
    output_dir = new_scratch_path(spark, "index")
    return rendering.index_folder(
        spark, input_dir, output_dir, whole_files=True
    ).select("word", "line")


def index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text index with term frequencies from files of any size, reading line by line."""
    input_dir = write_file_tree(spark, data_dir)
    output_dir = new_scratch_path(spark, "index")
    return rendering.index_folder(spark, input_dir, output_dir).select("word", "line")


def index_documents_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text index that maps each word to its documents, without term frequencies."""
    postings_df = postings.term_frequencies(
        tokenize_lines(explode_lines(_read_files(spark, data_dir)))
    )
    return rendering.write_index(
        postings_df, new_scratch_path(spark, "index"), frequencies=False
    )


def index_path_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build separate indexes for the first non-empty file and the ``*/*/*.txt`` glob."""
    input_dir = write_file_tree(spark, data_dir)
    output_dir = new_scratch_path(spark, "index")
    files = filter_visible_files(read_dataset(spark, data_dir, "text_files"))
    (first_file,) = files.filter(col("content") != "").agg(F.min("path")).first()

    def build_index(name: str, source_path: str) -> DataFrame:
        source_path = f"{input_dir}/{source_path}"
        index_dir = f"{output_dir}/{name}"
        lines = rendering.index_folder(spark, source_path, index_dir, whole_files=True)
        return lines.select(lit(name).alias("input"), "word", "line")

    glob_index = build_index("pattern", "*/*/*.txt")
    return (
        glob_index
        if first_file is None
        else glob_index.union(build_index("file", first_file))
    )


def scan_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that an index build would read, without opening them."""
    return build_file_manifest(spark, write_file_tree(spark, data_dir))


def index_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the postings as a table that supports lookups by word."""
    return _save_index(spark, data_dir).read()


def index_posting_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each word's postings into an array of structs."""
    return postings.build_posting_lists(_build_postings(spark, data_dir))


def index_union_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the files and the documents table separately, and union their postings."""
    documents = read_dataset(spark, data_dir, "documents")
    documents = documents.withColumn("doc_id", col("doc_id").cast("string"))
    documents = postings.repartition_by_document(documents, "text")
    corpora = {
        "files": _build_postings(spark, data_dir),
        "documents": postings.term_frequencies(
            explode_words(documents, words(col("text")))
        ),
    }
    return postings.union_postings(spark, corpora)


def index_folded_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index of normalized terms, ignoring case and punctuation."""
    return postings.count_normalized_terms(_read_files(spark, data_dir))


def index_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a positional index of the words in each file."""
    return _save_positional_index(spark, data_dir).read()


def index_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency and compute their cumulative corpus coverage."""
    return postings.build_vocabulary(_build_postings(spark, data_dir))


def index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an index, apply the file changes to it, and report the postings that changed."""
    index = FileIndex(spark, new_scratch_path(spark, "file-index"))
    index.build(_read_files(spark, data_dir))
    return index.apply_and_compare(read_dataset(spark, data_dir, "file_changes"))


def index_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index as text lines and parse them back into postings."""
    output_dir = new_scratch_path(spark, "index")
    parseable_postings = _build_postings(spark, data_dir).filter(
        rendering.is_parseable_id(col("doc_id"))
    )
    rendering.write_index(parseable_postings, f"{output_dir}/lines")
    return rendering.read_index(
        spark, f"{output_dir}/lines", f"{output_dir}/quarantine"
    )


def search_all_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that contain all words of each saved search."""
    return search.match_all_words(
        _save_index(spark, data_dir), _read_searches(spark, data_dir)
    )


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files that match each saved search as an exact phrase."""
    return search.match_phrases(
        _save_positional_index(spark, data_dir), _read_searches(spark, data_dir)
    )


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant documents for each saved search, ranked by BM25."""
    index = SearchIndex.save(
        _build_postings(spark, data_dir), new_scratch_path(spark, "search-index")
    )
    return search.rank_documents(index, _read_searches(spark, data_dir))


def search_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an autocomplete table of the top five words per prefix by document frequency."""
    return suggestions.build_prefix_completions(
        postings.word_counts(_build_postings(spark, data_dir))
    )


def search_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest indexed word for each out-of-vocabulary search term."""
    vocabulary = materialize(
        postings.word_counts(_build_postings(spark, data_dir)), "words"
    )
    return suggestions.correct_spelling(vocabulary, _read_searches(spark, data_dir))


def search_related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save word embeddings, and return each word's five nearest neighbours."""
    return semantics.find_related_words(_build_word_vectors(spark, data_dir))


def search_widened_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closely related words as query expansion terms for each saved search."""
    searches = _read_searches(spark, data_dir)
    search_terms = search.tokenize_searches(searches)
    related_words = semantics.find_related_words(
        _build_word_vectors(spark, data_dir), only=search_terms
    )
    return semantics.expand_searches(searches, related_words)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar documents to each document, for a "more like this" list."""
    return most_similar(materialize(_build_postings(spark, data_dir), "postings"))


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's top five keywords by TF-IDF."""
    return keywords.extract_keywords(
        materialize(_build_postings(spark, data_dir), "postings")
    )


def document_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a topic model on normalized terms and return each document's topic distribution."""
    terms = postings.count_normalized_terms(
        _read_files(spark, data_dir)
    ).withColumnRenamed("term", "word")
    terms = materialize(terms.drop("n_forms"), "terms")
    return TopicModel.train(terms, new_scratch_path(spark, "topic-model")).mixes(terms)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words at a 0.1% support threshold, without counting every word."""
    return keywords.find_frequent_words(tokenize_files(_read_files(spark, data_dir)))


def stream_index_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the index incrementally from a file stream of changes, across a restart."""
    stream_dir = new_scratch_path(spark, "index-stream")
    job = IndexStream(spark, f"{stream_dir}/inbox", f"{stream_dir}/state")
    job.seed(_read_files(spark, data_dir))
    return replay_table(job, read_dataset(spark, data_dir, "file_changes"))


def _read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_dataset(spark, data_dir, "text_files"))


def _read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "saved_searches")


def _build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings.term_frequencies(tokenize_files(_read_files(spark, data_dir)))


def _build_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    embedding = semantics.embed_words(
        materialize(_build_postings(spark, data_dir), "postings")
    )
    output_dir = new_scratch_path(spark, "word-vectors")
    return save_and_read(semantics.normalize_word_vectors(embedding), output_dir)


def _save_index(spark: SparkSession, data_dir: str) -> WordTable:
    return WordTable.save(
        _build_postings(spark, data_dir), new_scratch_path(spark, "postings")
    )


def _save_positional_index(spark: SparkSession, data_dir: str) -> WordTable:
    positions = postings.word_positions(read_dataset(spark, data_dir, "text_files"))
    return WordTable.save(positions, new_scratch_path(spark, "positions"))

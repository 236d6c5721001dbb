"""The operators of this package applied to a folder of Parquet tables; each function
takes (spark, folder) and returns a lazy DataFrame unless it says otherwise."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm import benchmark_leaks as benchmark_search
from clientele.llm import chat_tree, chunk_reuse, html_text, languages, near_copies, packing, pivot_search, secrets, spelling, token_files, turn_trie, vector_copies
from clientele.session import work_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document: doc_id, whether it was held out of learning, the
    predicted language and its score."""
    docs = table(spark, folder, "documents")
    model = languages.train(docs.where(languages.learnable()))
    found = languages.label_languages(docs.select("doc_id", "text"), model)
    held_out = F.coalesce(~languages.learnable(), F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, judged by how many documents and sources hold
    them. Candidates are computed once at call time."""
    return secrets.secret_report(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: a row for each piece with its
    sequence and offset. Documents are encoded once, at call time."""
    capacity = packing.Capacity()
    cut_up = packing.pieces(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), capacity.tokens)
    return packing.pack(cut_up, capacity)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as compact token files to a new folder in the session's
    work folder, at call time, and read back."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents: for each its group, named by the smallest
    doc_id in it, and whether it is the one to keep. Runs at call time."""
    found = near_copies.near_copies(table(spark, folder, "documents"))
    return found.select("doc_id", "component", (F.col("doc_id") == F.col("component")).alias("kept"), "copies")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))


def vector_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all vectors. Runs at call time."""
    return vector_copies.vector_copies(table(spark, folder, "embeddings"))


def nearest_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector the five others of highest inner product."""
    return pivot_search.top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Conversations formatted as a prefix tree and read back from it: for each its
    number of turns, and the length and SHA-256 of its turns, of the text to learn and
    of all formatted text. Runs at call time."""
    path = tokenizer("byte_bpe_50k.json")
    found = chat_tree.read_back(*chat_tree.prefix_tree(turns, path), path)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded and decoded, those with common passages sharing the work.
    Passages are found at call time."""
    return chunk_reuse.encode_shared(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark: its number of words, those in
    passages of benchmark items, the number of such items and the SHA-256 of their ids."""
    found = benchmark_search.find_leaks(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("leaked_items").cast("array<string>")), ",")
    hit = F.aggregate("leaks", F.lit(0).cast("long"), lambda n, leak: n + leak["words"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"),
        F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.size("leaks") > 0).alias("contaminated"),
    )


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of conversation prefixes, with the SHA-256 of the ids of the conversations
    that end at each node. Runs at call time."""
    nodes, ends = turn_trie.prefix_nodes(turns, conversations)
    digests = turn_trie.id_digests(ends)
    none = F.sha2(F.lit(""), 256)
    return nodes.join(digests, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none))


def word_variants(docs: DataFrame) -> DataFrame:
    """The words of all texts and the frequent form that each may be a variant of. Runs at
    call time."""
    return spelling.spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n")

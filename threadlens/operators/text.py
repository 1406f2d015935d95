"""Sentence splitting and tokenization as regular-expression column operations.

Rules:
- A sentence ends after '.', '!' or '?' immediately followed by whitespace (after the last
  mark of a run such as '...'), and at every line break. Pieces are trimmed; empty ones go.
- Tokens are the successive matches of ``word-or-context-character``: context characters
  come off a word's ends only, so "isn't", "3.5" and "good,great" stay whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.html import trim_space

# Context characters split off by the sentence tokenizer and by the whole-text tokenizer.
SENTENCE_CONTEXT_CHARS = "()?!.,"
TEXT_CONTEXT_CHARS = ".,;:!?*()\"'-"


def token_pattern(context_chars: str) -> str:
    """Regex whose successive matches are the tokens for a set of context characters."""
    cls = "".join("\\" + c if c in "-]\\^[" else c for c in context_chars)
    return rf"[^\s{cls}](?:\S*[^\s{cls}])?|[{cls}]"


SENTENCE_TOKEN = token_pattern(SENTENCE_CONTEXT_CHARS)
TEXT_TOKEN = token_pattern(TEXT_CONTEXT_CHARS)


def sentences_of(text: Column) -> Column:
    """Array of the trimmed, non-empty sentences of ``text``, in order."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), r"([.!?])(?=\s)", "$1\n")
    pieces = F.transform(F.split(marked, r"[\r\n]"), trim_space)
    return F.filter(pieces, lambda s: s != "")


def tokens_of(text: Column, pattern: str = SENTENCE_TOKEN) -> Column:
    """Array of the tokens of ``text`` under ``pattern``."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def split_sentences(posts: DataFrame, key: list[str], text: str = "text", with_count: bool = False) -> DataFrame:
    """One row per sentence: key columns, ``sent_id`` (0-based) and ``sentence``; with
    ``with_count`` also ``n_sent``, the number of sentences of the document."""
    sentences = posts.select(*key, sentences_of(F.col(text)).alias("_s"))
    extra = [F.size("_s").alias("n_sent")] if with_count else []
    return sentences.select(*key, *extra, F.posexplode("_s").alias("sent_id", "sentence"))


def tokenize_sentences(sentences: DataFrame, key: list[str]) -> DataFrame:
    """One row per token of each sentence: key, ``sent_id``, ``pos`` (0-based) and ``token``
    (and ``n_sent`` when the sentences carry it)."""
    extra = ["n_sent"] if "n_sent" in sentences.columns else []
    return sentences.select(
        *key, *extra, "sent_id", F.posexplode(tokens_of(F.col("sentence"))).alias("pos", "token")
    )


def tokenize_text(docs: DataFrame, key: list[str], text: str = "text",
                  pattern: str = TEXT_TOKEN) -> DataFrame:
    """One row per token of a whole text, with no sentence split: key, ``pos`` and ``token``."""
    return docs.select(*key, F.posexplode(tokens_of(F.col(text), pattern)).alias("pos", "token"))


def sentence_tokens(posts: DataFrame, key: list[str], text: str = "text") -> DataFrame:
    """Sentences and their tokens in one step: key, ``n_sent``, ``sent_id``, ``pos`` and ``token``."""
    return tokenize_sentences(split_sentences(posts, key, text, with_count=True), key)


def assemble_documents(df: DataFrame, key: list[str], text: str = "text") -> DataFrame:
    """One document per row: key columns and ``document`` (NULL text becomes '')."""
    return df.select(*key, F.coalesce(F.col(text), F.lit("")).alias("document"))

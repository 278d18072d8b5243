"""Every operator gives an empty result with its usual columns for empty tables."""

import os

import pytest
from pyspark.sql import functions as F

from tranchebook.llm import line_dedup, ngram_join, packing, reply_trees, templates, token_files, url_rules, vector_links

DOCUMENTS = "doc_id long, text string"


@pytest.mark.parametrize("name", ["packing", "vectors", "benchmark", "urls", "chats", "lines", "groups", "tokens"])
def test_empty_tables(spark, tmp_path, name):
    def empty(schema):
        return spark.createDataFrame([], schema)

    def tokens():
        file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        written = token_files.write_token_files(empty(DOCUMENTS), tmp_path.as_uri(), file, end_id=1)
        return token_files.read_token_files(written)

    made = {
        "packing": lambda: packing.pack_documents(empty(DOCUMENTS), packing.word_count(F.col("text"))),
        "vectors": lambda: vector_links.linked_vectors(empty("vec_id long, embedding array<float>")),
        "benchmark": lambda: templates.find_items(empty(DOCUMENTS), empty("item_id long, text string")),
        "urls": lambda: url_rules.judge_urls(empty("page_id long, url string"), empty("host string, path string, verdict string")),
        "chats": lambda: reply_trees.conversation_digests(empty("conv_id long, turn int, role string, text string")),
        "lines": lambda: line_dedup.remove_repeated_lines(empty(DOCUMENTS)),
        "groups": lambda: ngram_join.similar_documents(empty(DOCUMENTS)),
        "tokens": tokens,
    }[name]()
    assert made.columns and made.collect() == []

"""Tests that joining results to documents broadcasts based on row count rather than file size."""

from quadrille.llm.documents import join_document_results, document_key
from quadrille.runtime import MAX_BROADCAST_ROWS, stage
from tests.llm.support import make_documents_df
from tests.support import assert_same_rows, collect_tuples


def test_large_row_count_prevents_broadcast_despite_small_files(spark, capsys):
    rows = [(1, "one"), (None, "two")]
    docs = stage(make_documents_df(spark, rows))
    results = stage(docs.select(document_key(docs).alias("document")))
    joined = join_document_results(docs, results, MAX_BROADCAST_ROWS, "inner").select(
        "doc_id", "text"
    )
    assert_same_rows(collect_tuples(joined), rows)
    joined.explain()
    assert "Broadcast" not in capsys.readouterr().out

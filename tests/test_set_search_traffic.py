"""Test that the document similarity search shuffles its join keys once and uses compact numeric IDs."""

from quadrille.operators import set_search
from quadrille.runtime import create_local_df
from tests.support import collect_tuples


def test_join_keys_are_shuffled_once_with_numeric_family_ids(
    spark, scattered, monkeypatch, capsys
):
    def explain_candidate_join(*args, original_join=set_search._meetings):
        candidates_df = original_join(*args)
        assert dict(candidates_df.dtypes)["family_a"] == "bigint"
        candidates_df.explain()
        return candidates_df

    monkeypatch.setattr(set_search, "_meetings", explain_candidate_join)
    rows = [
        (doc, word)
        for doc, words in {"a": "pqr", "b": "pqs", "c": "rtuvw"}.items()
        for word in words
    ]
    pairs_df = set_search.find_similar_pairs(
        create_local_df(spark, rows, "doc string, word string"),
        set_search.MinCosine(0.5),
    )
    assert collect_tuples(pairs_df.select("doc_a", "doc_b", "shared")) == [
        ("a", "b", 2)
    ]
    assert capsys.readouterr().out.count("SortMergeJoin") == 1

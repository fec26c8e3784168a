"""Tests that the CLI exposes every job and its options."""

import pytest

from quadrille import cli
from quadrille.jobs import JOB_GROUPS
from tests.support import saved


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(
        job.__name__ in help_text for jobs in JOB_GROUPS.values() for job in jobs
    )


def test_options_are_parsed_as_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(["delay_tree_sweep", "data", "--depths", "2", "3"]).depths == [2, 3]
    assert (
        parse(["similar_document_pairs", "data", "--min-cosine", "0.7"]).min_cosine
        == 0.7
    )
    options = parse(["synonym_detection", "data", "--resume", "--output-dir", "out"])
    assert (options.resume, options.output_dir, options.n_pairs) == (True, "out", 20)
    with pytest.raises(SystemExit):
        parse(["synonym_detection", "data", "--n-pairs", "many"])


def test_result_is_printed_and_saved(spark, tiny_dir, output_dir, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        [
            "ngram_word_summary",
            tiny_dir,
            "--list-length",
            "2",
            "--result",
            f"{output_dir}/summary",
        ]
    )
    assert "vocabulary_size" in capsys.readouterr().out
    assert len(saved(spark, output_dir, "summary")) == 4

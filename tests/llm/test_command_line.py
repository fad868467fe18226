import runpy

from reelwright.sources.published import read_published
from tests.support import sample_dir


def test_corpus_job_runs_from_command_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        [
            "llm",
            "run",
            "source_schedule",
            sample_dir("sf0.001"),
            "--save",
            str(tmp_path),
        ],
    )
    runpy.run_module("reelwright.llm", run_name="__main__")
    assert read_published(spark, str(tmp_path)).filter("selected").count() == 200

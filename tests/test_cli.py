"""The command line lists reports and runs one into a new folder."""

import pytest

from fleetlens.__main__ import main


def test_list_and_run(spark, sf0001, tmp_path, capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert "wait_deltas" in names and "stream_session_deltas" in names
    out = str(tmp_path / "ranking")
    main(["run", "wait_ranking", sf0001, out])
    assert spark.read.parquet(out).count() == spark.read.parquet(out).distinct().count() > 0
    with pytest.raises(Exception):
        main(["run", "wait_ranking", sf0001, out])  # an existing output folder is never replaced

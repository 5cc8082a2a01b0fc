"""Raw review lines that can't be numbered; all lines are made up."""

import pytest

from ratewise.sources.ingest import number_lines


def test_blank_lines_stop_the_run(spark, tmp_path):
    (tmp_path / "raw.json").write_text('{"asin": "a"}\n\n{"asin": "b"}\n')
    with pytest.raises(Exception, match="blank"):
        number_lines(spark, str(tmp_path / "raw.json"), str(tmp_path / "out"))

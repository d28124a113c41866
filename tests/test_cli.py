from datetime import datetime

import pytest

from piecework import cli
from tests.support import get_test_data_dir


def test_job_parameters_become_typed_options():
    parse = cli.build_parser().parse_args
    options = parse(
        "refresh_rebuild --data-dir in --cutoffs 2025-03-10 2025-03-17T12:00".split()
    )
    assert options.cutoffs == [datetime(2025, 3, 10), datetime(2025, 3, 17, 12)]
    assert "output_dir" not in options
    assert parse("generate_logs --data-dir in --size 5".split()).size == 5
    with pytest.raises(SystemExit):
        parse(["reconstruct"])


def test_summary_supports_vietnamese_headers(spark, capsys):
    cli.main(
        ["loss_summary", "--data-dir", get_test_data_dir("sf0.001"), "--language", "vi"]
    )
    assert "Loại lỗi" in capsys.readouterr().out


def test_job_result_is_written_and_printed(spark, tmp_path, capsys):
    arguments = [
        "loss_summary",
        "--data-dir",
        get_test_data_dir("sf0.001"),
        "--result-dir",
        str(tmp_path / "r"),
    ]
    cli.main([*arguments, "--output-dir", str(tmp_path / "store")])
    assert "H3_Operational" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "r")).columns == [
        "missing_fragment",
        "error_type",
        "error_count",
    ]
    assert (tmp_path / "store" / "Summary").is_dir()

import datetime as dt
import os

from fleetlens.plans.storage import folder_sizes
from fleetlens.sources.errorlog import list_files, read_error_log_text

# Made-up error-log lines for the test.
LOG = (
    "2024-03-01 00:24:06.90 spid191s     I/O requests taking longer than 15 seconds.\n"
    "2024-03-01 00:25:00.12 Logon        Login failed for user 'sa'. [CLIENT: 10.0.0.1]\n"
    "\tat line 303 of the configuration batch\n"
)


def _write(folder, name, text, encoding="utf-8"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_error_log_text_utf8_and_wide(spark, tmp_path):
    _write(tmp_path / "server_id=7", "ERRORLOG", LOG)
    _write(tmp_path / "server_id=7", "ERRORLOG.2", LOG.replace("\n", "\r\n"), encoding="utf-16-le")
    narrow = sorted(read_error_log_text(spark, str(tmp_path / "server_id=7" / "ERRORLOG")).collect(),
                    key=lambda r: r.text)
    assert sorted(r.is_continuation for r in narrow) == [False, False, True]
    first = next(r for r in narrow if r.process_info == "spid191s")
    assert first.log_date == dt.datetime(2024, 3, 1, 0, 24, 6, 900000)
    assert first.text.startswith("I/O requests") and first.server_id == 7 and first.log_number == 0
    cont = next(r for r in narrow if r.is_continuation)
    assert cont.log_date is None and cont.process_info is None and cont.text.endswith("batch")
    wide = read_error_log_text(spark, str(tmp_path / "server_id=7" / "ERRORLOG.2"), encoding="UTF-16LE").collect()
    assert sorted((r.log_number, r.process_info or "") for r in wide) == [(2, ""), (2, "Logon"), (2, "spid191s")]


def test_listing_and_folder_sizes(spark, tmp_path):
    _write(tmp_path / "a", "x.bak", "1" * 3_000_000)
    _write(tmp_path / "a" / "b", "y.bak", "1" * 1_200_000)
    listing = list_files(spark, str(tmp_path), "*.bak")
    assert listing.count() == 2
    ranked = folder_sizes(listing).collect()
    assert [(r.rank, r.folder.rsplit("/", 1)[-1], r.size_mb) for r in ranked] == [(1, "a", 2), (2, "b", 1)]

import pytest

from retainlab.sources.csv_exports import load_csv_export
from retainlab.sources.tables import read_employees
from retainlab.sources.validated import valid_rows
from retainlab.spec import EMPLOYEES


def test_employees_survive_a_round_trip(spark, data_root, tmp_path):
    from retainlab.sources.results import same_rows

    table = read_employees(spark, f"{data_root}/odd")
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    table.write.options(**options).csv(str(tmp_path / "csv"))
    table.select(*reversed(table.columns)).limit(50).write.mode("append").options(**options).csv(str(tmp_path / "csv"))
    valid, quarantined, _ = load_csv_export(spark, str(tmp_path / "csv"), out_dir=str(tmp_path / "out"))
    whole = table.union(table.limit(50))
    assert same_rows(valid, valid_rows(whole)) and valid.columns == list(EMPLOYEES.names)
    assert valid.count() + quarantined.count() == whole.count()


ROW = {n: "1" for n in EMPLOYEES.names} | {"Gender": "Male", "Marital_Status": "Single", "Department": "IT", "Job_Role": "Analyst",
                                           "Overtime": "No", "Attrition": "Yes"}


def written(path, rows, names=EMPLOYEES.names, end="\n"):
    path.write_text(end.join([",".join(names), *(",".join(r[n] for n in names) for r in rows)]) + end, encoding="utf-8", newline="")


def test_odd_records(spark, tmp_path):
    # Records made up for the test: quoted text, empty fields, and records that do not fit.
    texts = ['" a, ""b""\\ "', '"two\nlines"', '"x\r\ny"', '""', "", "Ｓａｌｅｓ", "\\", " spaced "]
    (tmp_path / "in").mkdir()
    written(tmp_path / "in/a.csv", [ROW | {"Department": t} for t in texts])
    names = ["Note", *reversed(EMPLOYEES.names)]
    bad = [ROW | {"Note": "n", "Age": "old"}, ROW | {"Note": "n", "Attrition": "Maybe"}, ROW | {"Note": "n", "Age": "41"}]
    written(tmp_path / "in/b.csv", bad, names)
    with open(tmp_path / "in/b.csv", "a") as f:
        f.write("too,short\n")
    valid, quarantined, _ = load_csv_export(spark, str(tmp_path / "in"), out_dir=str(tmp_path / "out"))
    assert sorted(r.Department for r in valid.collect()) == sorted(
        [' a, "b"\\ ', "two\nlines", "x\r\ny", "", "Ｓａｌｅｓ", "\\", " spaced ", "IT"])
    assert sorted((r.reason, r.record is not None) for r in quarantined.collect()) == [
        ("malformed", True), ("malformed", True), ("null", False), ("target", False)]


def test_missing_file_or_column_fails(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        load_csv_export(spark, str(tmp_path / "none"))
    written(tmp_path / "a.csv", [ROW], EMPLOYEES.names[1:])
    with pytest.raises(ValueError, match="Employee_ID"):
        load_csv_export(spark, str(tmp_path / "a.csv"))

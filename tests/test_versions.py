import pytest

from retainlab.operators.versions import split_versions
from retainlab.plans import jobs, preparation
from retainlab.sources.published import published_run, read_published
from retainlab.sources.results import same_rows
from retainlab.sources.validated import read_valid_employees

from .oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_employees(spark, data_root, tmp_path, folder):
    data = f"{data_root}/{folder}"
    current = preparation.current_employees(spark, data, str(tmp_path))
    assert_matches(current, data, preparation.CURRENT_EMPLOYEES_SQL)
    valid = read_valid_employees(spark, data)
    history = read_published(spark, f"{tmp_path}/current_employees", "history")
    only = current.select(*valid.columns)
    assert same_rows(only.union(history), valid.distinct())
    again, older = split_versions(only, "Employee_ID", "Years_at_Company")
    assert same_rows(again.select(*valid.columns), only) and older.isEmpty()


def test_readers_see_the_last_finished_run(spark, sf, tmp_path, monkeypatch):
    job = f"{tmp_path}/explanation"
    with pytest.raises(FileNotFoundError):
        published_run(spark, job)
    first = jobs.explanation_tables(spark, sf, out_dir=str(tmp_path)).collect()
    run = published_run(spark, job)
    assert read_published(spark, job, "representative_rows").count() == 25

    def fails(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(jobs.X, "representative_rows", fails)
    with pytest.raises(RuntimeError):
        jobs.explanation_tables(spark, sf, out_dir=str(tmp_path))
    assert published_run(spark, job) == run
    monkeypatch.undo()
    assert jobs.explanation_tables(spark, sf, out_dir=str(tmp_path)).collect() == first
    assert published_run(spark, job) != run

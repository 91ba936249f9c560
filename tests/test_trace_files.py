"""Reading headerless trace files: part ranges, single files and awkward text."""

import gzip

import pytest
from pyspark.errors import AnalysisException

from taskpulse.sources import trace
from taskpulse.sources.trace import read_trace


def write(folder, number, *lines):
    folder.mkdir(exist_ok=True)
    with gzip.open(folder / f"part-{number:05d}-of-00500.csv.gz", "wt") as f:
        f.write("".join(line + "\n" for line in lines))


def test_part_range_and_single_file(spark, tmp_path):
    path = tmp_path / "machine_attributes"
    write(path, 7, "0,1,a,x,0")
    assert [r.source_file for r in read_trace(spark, "machine_attributes", str(path), (160, 164)).collect()] == [
        "part-00007-of-00500.csv.gz"
    ]
    write(path, 160, "5,2.0,b,y,1")
    found = read_trace(spark, "machine_attributes", str(path), (160, 164)).collect()
    assert [(r.time, r.machine_ID, r.attribute_deleted) for r in found] == [(5, 2, True)]
    assert read_trace(spark, "machine_attributes", str(path), (200, 210)).isEmpty()


def test_text_comes_back_as_written(spark, tmp_path):
    path = tmp_path / "machine_attributes"
    write(path, 1, '0,1,a," say ""hi"", twice ",0', '0,1,b,"",0', "0,1,c,,1", '0,1,d, back\\slash ,0')
    rows = {r.attribute_name: r.attribute_value for r in read_trace(spark, "machine_attributes", str(path)).collect()}
    assert rows == {"a": ' say "hi", twice ', "b": None, "c": None, "d": " back\\slash "}


def test_missing_folder_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_trace(spark, "job_events", str(tmp_path / "absent"))


def test_tasks_share_the_lines_of_a_large_file(spark, tmp_path, monkeypatch):
    path = tmp_path / "machine_attributes"
    # The blank, short and long lines at the end are made up for the test.
    write(path, 1, *[f'{i},{i}.0,a,"x, {i}",0' for i in range(500)], "", " ", "500,1", "501,1,b,y,1,more")
    whole = read_trace(spark, "machine_attributes", str(path))
    monkeypatch.setattr(trace, "GZIP_BYTES_PER_TASK", 100)
    dealt = read_trace(spark, "machine_attributes", str(path))
    per_task = [len(rows) for rows in dealt.rdd.glom().collect()]
    assert sum(per_task) == 502 and max(per_task) < 100
    assert sorted(dealt.collect(), key=lambda r: r.time) == whole.collect()
    assert [tuple(r)[:5] for r in whole.collect()[-2:]] == [(500, 1, None, None, None), (501, 1, "b", "y", True)]

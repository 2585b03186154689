"""Reading tab-separated dumps: header names, the missing mark, literal quotes."""

import os
import tempfile

import pytest

from reelhouse.operators import catalog as cat
from reelhouse.plans.dump_intake import quarantine_dump_lines
from reelhouse.sources.dumps import DUMPS, read_dump, read_dumps


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_dump_rules(spark):
    folder = tempfile.mkdtemp(prefix="dumps-")
    # Made-up dump rows: quotes, the missing mark, empty fields, an extra column, another column order.
    _write(folder, "title.basics.tsv", [
        "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres\textra",
        'tt1\tmovie\t"Quoted" title\tx\t0\t1990\t\\N\t90\tDrama,Comedy\tz',
        "tt2\tmovie\t\\N\tx\t0\t\t\\N\t\\N\tDrama\tz",
        "tt3\tshort\t  padded  \tx\t0\t2001\t\\N\t\\N\t\\N\tz",
    ])
    _write(folder, "title.crew.tsv", ["directors\ttconst\twriters", "nm1, nm2\ttt1\t\\N", "\\N\ttt2\tnm1"])
    _write(folder, "title.principals.tsv", [
        "tconst\tordering\tnconst\tcategory\tjob\tcharacters",
        'tt1\t1\tnm3\tactor\t\\N\t["A"]', "tt1\t2\tnm4\tactress\t\\N\t\\N", "tt2\t1\tnm3\tactor\t\\N\t\\N",
    ])
    _write(folder, "name.basics.tsv", [
        "nconst\tprimaryName\tbirthYear\tdeathYear\tprimaryProfession\tknownForTitles",
        "nm1\tAda\t\\N\t\\N\t\t", "nm2\t\\N\t\\N\t\\N\t\t", "nm3\tCy\t\\N\t\\N\t\t", "nm4\tDi | Dee\t\\N\t\\N\t\t",
    ])
    dumps = read_dumps(spark, folder)
    titles = {r["tconst"]: r for r in dumps["title_basics"].collect()}
    assert titles["tt1"]["primaryTitle"] == '"Quoted" title'
    assert titles["tt2"]["primaryTitle"] is None and titles["tt2"]["startYear"] is None
    assert titles["tt3"]["primaryTitle"] == "  padded  " and titles["tt3"]["genres"] is None
    assert dumps["title_principals"].schema["ordering"].dataType.simpleString() == "int"
    rows = {r["tconst"]: r for r in cat.build_catalog(dumps["title_basics"], dumps["title_crew"],
                                                      dumps["title_principals"], dumps["name_basics"]).collect()}
    assert rows["tt1"]["directors"] == ["Ada"] and rows["tt1"]["actors"] == ["Cy", "Di | Dee"]
    assert rows["tt2"]["directors"] == [] and rows["tt2"]["actors"] == ["Cy"] and rows["tt2"]["startYear"] == 0
    with pytest.raises(ValueError):
        read_dump(spark, os.path.join(folder, "title.crew.tsv"), ("tconst", "missing_column"))


def test_broken_lines_are_quarantined(spark):
    folder = tempfile.mkdtemp(prefix="dumps-")
    for file, columns, _ in DUMPS.values():
        _write(folder, file, ["\t".join(columns), "\t".join(["x1", *["1"] * (len(columns) - 1)])])
    # Made-up crew lines: one short, one long and repeated, one broken by a line feed in a field, an empty one.
    _write(folder, "title.crew.tsv", ["tconst\tdirectors\twriters", "tt1\tnm1\t\\N", "tt2\tnm1", 'tt3\t"nm1\t\tnm9',
                                      "", 'tt3\t"nm1\t\tnm9', "tt4\tnm", "1\tnm2"])
    found = quarantine_dump_lines(spark, folder)
    assert sorted(map(tuple, found.collect())) == [
        ("title_crew", "1\tnm2", 2, "too_few", 1), ("title_crew", "tt2\tnm1", 2, "too_few", 1),
        ("title_crew", 'tt3\t"nm1\t\tnm9', 4, "too_many", 2), ("title_crew", "tt4\tnm", 2, "too_few", 1)]
    crew = read_dumps(spark, folder)["title_crew"].collect()
    assert [(r["tconst"], r["directors"], r["writers"]) for r in crew] == [("tt1", "nm1", None)]

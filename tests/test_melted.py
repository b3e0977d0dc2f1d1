"""Melted folders against a reader that goes character by character, with files cut into many splits."""

import random

from rivulet.sources.melted import melt_folder


def read_by_hand(text):
    """Records as lists of cells; the last is None if its quote is never closed."""
    records, cells, at = [], [], 0
    while at < len(text):
        if not cells and text[at] == "\n":
            at += 1
            continue
        cell = ""
        if text[at] == '"':
            at += 1
            while True:
                if at >= len(text):
                    return records + [None]
                if text[at] == '"' and text[at + 1:at + 2] != '"':
                    at += 1
                    break
                cell += text[at]
                at += 2 if text[at] == '"' else 1
        while at < len(text) and text[at] not in ",\n":
            cell += text[at]
            at += 1
        cells.append(cell)
        if text[at:at + 1] == ",":
            at += 1
            if at == len(text) or text[at] == "\n":
                cells.append("")
            else:
                continue
        records.append(cells)
        cells, at = [], at + 1
    return records


def test_equals_reading_by_hand(spark, tmp_path):
    rng = random.Random(8)
    # made-up files: quoted commas, quotes and line breaks, plain quotes, uneven rows, empty lines, one quote left open
    cell = lambda: rng.choice(["a", "", "1.5", 'x"y', '"q"', '"a,b"', '"say ""hi"""', '"two\nlines"', '"\n\n,"', "é", '"a"b', '""'])
    files = {}
    for i in range(12):
        rows = [",".join(cell() for _ in range(rng.choice([3, 3, 3, 2, 4]))) + rng.choice(["\n", "\n", "\n\n"]) for _ in range(60)]
        files[f"f{i}.csv"] = 'site,"a\nb",site\n' + "".join(rows) + ('x,"open\nto the, end\n' if i % 4 == 0 else "")
    files["only header.csv"] = "a,b"
    (tmp_path / "raw").mkdir()
    for name, text in files.items():
        (tmp_path / "raw" / name).write_text(text)
    want, aside = [], []
    for name, text in files.items():
        (header, *records) = read_by_hand(text)
        for n, cells in enumerate(records, 1):
            if cells is None or len(cells) > len(header):
                aside.append((name, n))
                continue
            want += [(name, n, k + 1, header[k], cells[k] if k < len(cells) else None) for k in range(len(header))]
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "97b")
        spark.conf.set("spark.sql.files.openCostInBytes", "0b")
        cells, rest = melt_folder(spark, str(tmp_path / "raw"))
        got = sorted(map(tuple, cells.collect()), key=str)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert got == sorted(want, key=str)
    assert sorted((r.source_file, r.row_num) for r in rest.collect()) == sorted(aside)

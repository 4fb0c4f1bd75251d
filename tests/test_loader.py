import os


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_command_line_cook_reports_and_exits(spark, scratch, capsys):
    from tablesmith.cli import main

    header = "LoadType|Table|TargetLocationRaw|TargetLocationCooked|TargetLocationTableSchema|HiveDatabase|HiveTable\n"
    _write(f"{scratch}/conf/m.txt", header + "full|t|raw/t|cooked/t|meta/t|lake_cli|t\n"
                                             "full|u|raw/u|cooked/u|meta/u|lake_cli|u\n")
    _write(f"{scratch}/meta/t/part-0", "t☺id☺1☺NO☺int☺10☺0\n")
    _write(f"{scratch}/raw/t/part-0", "5\n-3\n")
    _write(f"{scratch}/meta/u/part-0", "u☺id☺1☺NO☺int☺10☺0\n")
    code = main(["cook", "--manifest", f"{scratch}/conf/m*.txt", "--root", scratch, "--warehouse", f"{scratch}/lake"])
    out = capsys.readouterr().out
    assert code == 1  # table u has no raw files
    assert "t\tfull\tcooked\t2" in out and "u\tfull\tfailed" in out
    assert sorted(r[0] for r in spark.table("lake_cli.t").collect()) == [0, 5]

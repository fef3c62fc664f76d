import gzip
import os
from webloom.sources.lists import parameter_grid, read_corpus_csv, read_entity_list, stop_words


def test_read_corpus_csv_gz(spark, scratch):
    path = os.path.join(scratch, "corpus.csv.gz")
    # Corpus rows made up for the test.
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write('id,text\n1,"First line\nsecond, with ""quotes"""\n2,plain\n')
    rows = sorted(read_corpus_csv(spark, path).collect())
    assert [r["text"] for r in rows] == ['First line\nsecond, with "quotes"', "plain"]


def test_read_entity_list_trims_and_dedupes(spark, scratch):
    path = os.path.join(scratch, "entities.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("united nations\n  united nations\t\n\n \nGeneral Assembly\n")
    got = sorted(r["phrase"] for r in read_entity_list(spark, path).collect())
    assert got == ["General Assembly", "united nations"]


def test_stop_words_add_extras(spark):
    extras = spark.createDataFrame([("  Foo ",), ("",), ("the",)], "term string")
    terms = {r["term"] for r in stop_words(spark, extras).collect()}
    assert "foo" in terms and "the" in terms and "" not in terms


def test_parameter_grid(spark):
    grid = parameter_grid(spark, sizes=(50, 100), windows=(2,), skip_gram=(0, 1), algorithms=("w2v", "ft"))
    names = {r["model"] for r in grid.collect()}
    assert len(names) == 8 and "ft_vs_100_wn_2_sg_0" in names

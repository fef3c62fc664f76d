import os

from webloom.sinks.csv_header import add_header
from webloom.sources.derivatives import read_derivative


def test_add_header_rejects_wrong_field_counts(spark, scratch):
    src = os.path.join(scratch, "raw.csv")
    with open(src, "w", encoding="utf-8") as f:
        f.write('20190312,a.example,http://a/,"x, ""y""\nz",en\n')
        f.write("20190312,b.example,http://b/,short\n")
        f.write("1,2,3,4,5,6\n")
        f.write(",,http://c/,,\n")
    out = os.path.join(scratch, "out")
    rejected = add_header(spark, src, ["crawl_date", "domain", "url", "content", "language"], out,
                          rejected=os.path.join(scratch, "bad"))
    assert rejected.count() == 2
    back = read_derivative(spark, out)
    got = sorted(back.collect(), key=lambda r: r["url"])
    assert got[0]["content"] == 'x, "y"\nz' and got[1]["crawl_date"] is None and len(got) == 2

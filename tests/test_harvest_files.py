import datetime as dt
import glob
import os

from threadlens.operators.links import comment_growth
from threadlens.plans import harvest, jobs
from threadlens.session import checkpoint_root
from threadlens.streaming.jobs import PAGE_SCHEMA

DAY = dt.date(2031, 5, 6)


def test_a_missing_link_keeps_its_cell(spark):
    cells = spark.createDataFrame([(DAY, "a", 0, "x"), (DAY, "a", 1, None), (DAY, "a", 2, "z")], "run_date date, community string, cell int, link string")
    communities = spark.createDataFrame([(0, "a")], "seed_pos int, community string")
    assert {r.line for r in harvest.link_matrix_lines(cells, communities, [DAY]).collect()} == {",0,1,2", "a,x,,z"}


def test_a_day_without_posts_gets_its_files(spark, tmp_path):
    # A made-up listing page that links to no post.
    page = {"page_id": 1, "run_date": DAY, "fetched_at": dt.datetime(2031, 5, 6), "community": "a", "kind": "listing",
            "url": "https://forum.example/a", "http_status": 200, "html": "<html><body></body></html>"}
    spark.createDataFrame([page], PAGE_SCHEMA).write.parquet(f"{tmp_path}/crawl_pages.parquet")
    spark.createDataFrame([(0, "a")], "seed_pos int, community string").write.parquet(f"{tmp_path}/communities.parquet")
    assert jobs.harvest_threads_job(spark, str(tmp_path)).count() == 0
    root = checkpoint_root(spark).removeprefix("file:")
    for name in ("comments/06_05_31_forum.json", "06_05_31_forum_links.csv"):
        assert glob.glob(f"{root}/**/harvest_threads/*/{name}", recursive=True)


def listing(page_id, community, links):
    """What a made-up listing page holds."""
    return (page_id, DAY, community, "listing", f"https://forum.example/{community}", dt.datetime(2031, 5, 6), [(x, "") for x in links], None)


CONTENTS = ("page_id long, run_date date, community string, kind string, url string, fetched_at timestamp, "
            "links array<struct<href:string,anchor_text:string>>, comments array<string>")


def test_wide_and_odd_link_matrices_read_back(spark, tmp_path):
    wide = [f"/{i}" for i in range(50_000)]
    odd = ['/a,b', '/say"so"', "/line\nbreak", "", '"', '/end,"']
    communities = spark.createDataFrame([(0, "wide"), (1, 'o"dd, too'), (2, "none")], "seed_pos int, community string")
    contents = spark.createDataFrame([listing(1, "wide", wide), listing(2, 'o"dd, too', odd)], CONTENTS)
    cells = harvest.write_link_matrix(contents, communities, str(tmp_path))
    assert cells.count() == 150_000 and cells.where("link IS NOT NULL").count() == 50_005
    back = {(r.community, r.link_pos): r.link for r in harvest.read_link_matrix(spark, str(tmp_path)).collect()}
    site = "https://forum.example"
    assert back == {("wide", i): site + x for i, x in enumerate(wide)} | {
        ('o"dd, too', i): x.replace("\n", "%0A") if x == '"' else site + x.replace("\n", "%0A") for i, x in enumerate(odd) if x}


def test_one_day_is_written_by_several_tasks_in_order(spark, tmp_path):
    names = [f"c{i:03d}" for i in range(40)]
    communities = spark.createDataFrame(list(enumerate(names)), "seed_pos int, community string")
    threads = spark.createDataFrame([(DAY, n, f"{n}/x", 0, ["first", "second"]) for n in names],
                                    "run_date date, community string, link string, link_pos int, comments array<string>")
    counts = harvest.write_comment_tree(threads, communities, str(tmp_path), part_bytes=500)
    assert {(r.n_posts, r.n_comments) for r in counts.collect()} == {(1, 2)} and counts.count() == 40
    files = sorted(glob.glob(os.path.join(tmp_path, "comments", "06_05_31_forum.json", "part-*")))
    lines = [line for f in files for line in open(f, encoding="utf-8").read().splitlines()]
    assert len(files) > 2 and [line[2:6] for line in lines] == names


def test_comment_growth_across_gaps(spark):
    day = lambda n: dt.date(2031, 5, n)
    rows = [(day(1), "a", "x", "1,234 comments"), (day(4), "a", "x", "1,200 comments"), (day(5), "a", "x", "comment"), (day(9), "a", "x", "7"),
            (day(2), "b", "x", "5 comments"), (day(3), "a", "X", None)]
    got = comment_growth(spark.createDataFrame(rows, "run_date date, community string, link string, anchor_text string")).collect()
    assert {(r.run_date.day, r.community, r.link): (r.n_comments, r.prev_date and r.prev_date.day, r.prev_comments, r.gained) for r in got} == {
        (1, "a", "x"): (1234, None, None, None), (4, "a", "x"): (1200, 1, 1234, -34), (5, "a", "x"): (0, 4, 1200, -1200), (9, "a", "x"): (7, 5, 0, 7),
        (2, "b", "x"): (5, None, None, None), (3, "a", "X"): (0, None, None, None)}

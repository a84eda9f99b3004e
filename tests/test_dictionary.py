from feedlens.operators import dictionary_quality as dq
from feedlens.operators import entities as ent
from feedlens.operators import posts as po
from feedlens.sources import dictionary as dic
from tests.helpers import fetch_rows, kinds_df, lines_df, listing, log_df, post

WORD_LISTS = {
    "people.txt": ["# people list", "   # indented comment", "", "Ada \r", "\tGrace"],
    "languages.txt": ["Scala", "Python", "Java", "JavaScript", "Go", "C++", "C#"],
    "universities.txt": ["Berkeley"],
    "places.txt": ["New York", "Stockholm", "Stockholm", "Berkeley", "stockholm"],
    "organizations.txt": ["Apache"],
    "README.txt": ["Not a name"],
}


def test_scan_trims_and_drops_comments_but_keeps_c_sharp(spark):
    scanned = dic.dictionary_scan(lines_df(spark, WORD_LISTS))
    names = [r.entity_name for r in scanned.filter("file_name = 'people.txt'").orderBy("line_id").collect()]
    assert names == ["Ada", "Grace"]
    assert scanned.filter("entity_name = 'C#'").count() == 1


def test_tag_falls_back_to_person_and_union_ignores_unclaimed_files(spark):
    lines, kinds = lines_df(spark, WORD_LISTS), kinds_df(spark)
    tagged = dic.dictionary_tag(dic.dictionary_scan(lines), kinds)
    assert tagged.filter("file_name = 'README.txt'").first().entity_type == "Person"
    uni = tagged.filter("file_name = 'universities.txt'").first()
    assert (uni.entity_type, uni.parent_type) == ("University", "Organization")
    union = dic.dictionary_union(lines, kinds)
    assert union.filter("entity_name = 'Not a name'").count() == 0
    assert union.filter("entity_name = 'Stockholm'").count() == 2


def test_missing_files_and_directories_are_issues(spark):
    partial = {k: v for k, v in WORD_LISTS.items() if k not in ("organizations.txt", "universities.txt")}
    lines, kinds = lines_df(spark, partial), kinds_df(spark)
    issues = sorted((r.reason, r.subject) for r in dic.dictionary_load_issues(lines, kinds).collect())
    assert issues == [("file_not_loaded", "organizations.txt"), ("file_not_loaded", "universities.txt")]
    missing = sorted((r.reason, r.subject) for r in dic.dictionary_load_issues(lines, kinds, "other").collect())
    assert missing == [("directory_not_found", "other")]
    assert dic.dictionary_union(lines, kinds, "other").count() == 0


def test_hand_checked_ranking(spark):
    lines, kinds = lines_df(spark, WORD_LISTS), kinds_df(spark)
    a = listing(
        post("Scala and scala", "SCALA beats javascript"),
        post("Python, anyone?", "I like C++ in New York"),
        post("Berkeley", "Stockholm\tgo"),
        post("", "Scala"),
    )
    b = listing(post(" ", "scala \U0001F600"))
    valid = po.valid_post_rows(log_df(spark, fetch_rows([a, b])))
    d = dic.dictionary_union(lines, kinds)
    counts = ent.count_mentions(ent.mention_ids(valid, d), d)
    ranking = [tuple(r)[1:] for r in ent.entity_ranking(counts).collect()]
    assert ranking == [
        ("Place", "Stockholm", 2),
        ("ProgrammingLanguage", "Scala", 2),
        ("Place", "Berkeley", 1),
        ("Place", "stockholm", 1),
        ("ProgrammingLanguage", "C++", 1),
        ("ProgrammingLanguage", "Go", 1),
        ("ProgrammingLanguage", "JavaScript", 1),
        ("University", "Berkeley", 1),
    ]
    summary = {r.entity_type: r.mentions for r in ent.entity_type_summary(counts, kinds).collect()}
    assert summary == {"total": 10, "Person": 0, "Organization": 0, "University": 1, "Place": 4,
                       "Technology": 0, "ProgrammingLanguage": 5}
    top = ent.entity_top_k(counts, 3).collect()
    assert [r.rank_no for r in top] == [1, 2, 3] and top[2].entity_name == "Berkeley"


def test_dictionary_issues(spark):
    d = dic.dictionary_union(lines_df(spark, WORD_LISTS), kinds_df(spark))
    got = {(r.issue, r.entity_type, r.name_key): r.lines for r in dq.dictionary_issues(d).collect()}
    assert got[("repeated", "Place", "stockholm")] == 3
    assert got[("case_variants", "Place", "stockholm")] == 3
    assert got[("multi_type", None, "berkeley")] == 2
    assert got[("unmatchable", "Place", "new york")] == 1


def test_partial_directory_on_the_tables(spark, data_dir):
    import os

    from feedlens.plans import queries as q

    folder = os.path.join(data_dir, "sf0.001")
    types = {r.entity_type for r in q.dictionary_union(spark, folder, "partial").select("entity_type").distinct().collect()}
    assert types == {"Person", "ProgrammingLanguage", "Place"}
    issues = sorted((r.reason, r.subject) for r in q.dictionary_load_issues(spark, folder, "partial").collect())
    assert issues == [("file_not_loaded", "organizations.txt"), ("file_not_loaded", "universities.txt")]
    assert q.dictionary_load_issues(spark, folder).count() == 0
    missing = [(r.reason, r.subject) for r in q.dictionary_load_issues(spark, folder, "absent").collect()]
    assert missing == [("directory_not_found", "absent")]

"""Missing input files are reported, not raised."""
from feedlens.sources.files import read_word_lists


def test_a_missing_word_list_folder_has_no_lines(spark, scratch):
    assert read_word_lists(spark, f"{scratch}/absent").count() == 0

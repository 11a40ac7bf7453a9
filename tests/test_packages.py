"""Spec reading, PEP 440 comparison and bump plans on hand-written package files."""

from packaging.version import Version

from runlens.operators.packages import outdated_packages, sort_text, spec_bump_plan, spec_fields

# Made-up package files for the test.
FILES = [
    ("alpha", 1, "alpha.changes", "Version: 9.9\n"),
    ("alpha", 2, "alpha.spec", "Name: alpha\nVersion:   1.9  \nSource0: other\n"
                               "Source:  https://dl.example.org/alpha/alpha-%{version}.tar.gz\n"),
    ("alpha", 3, "alpha-doc.spec", "Version: 0\nSource: none\n"),
    ("beta", 1, "beta.spec", "Version: 2.0rc1\nSource: https://dl.example.org/b/beta-%{version}.zip"
                             "?x=1\n# Version: 2.0rc1 again\n"),
    ("gamma", 1, "gamma.spec", "Version: 1.0\nSource: gamma-%{version}.tgz\n"),
    ("delta", 1, "delta.spec", "Version: 15-SP6-141.7\nSource: d-%{version}.tgz\n"),
    ("eps", 1, "eps.spec", "Summary: no version here\nSource: e.tgz\n"),
    ("eta", 1, "eta.spec", "Version:\nRelease: 3\nSource: e.tgz\n"),
    ("zeta", 1, "README", "nothing"),
]
WANTED = [("alpha", "1.10"), ("beta", "2.0"), ("gamma", "1"), ("delta", "16"), ("eps", "1"),
          ("zeta", "1")]


def test_spec_fields(spark):
    files = spark.createDataFrame(FILES, "package string, pos int, filename string, content string")
    got = {r.package: (r.spec_file, r.version, r.source, r.reject)
           for r in spec_fields(files).collect()}
    assert got["alpha"] == ("alpha.spec", "1.9",
                            "https://dl.example.org/alpha/alpha-%{version}.tar.gz", None)
    assert got["eps"][3] == "no_version" and got["zeta"][3] == "no_spec"
    assert got["eta"] == ("eta.spec", None, "e.tgz", "no_version")


def test_outdated_and_plan(spark):
    files = spark.createDataFrame(FILES, "package string, pos int, filename string, content string")
    wanted = spark.createDataFrame(WANTED, "package string, wanted_version string")
    outdated = outdated_packages(spec_fields(files), wanted)
    rows = {r.package: r.reject for r in outdated.collect()}
    # 1.9 < 1.10 and 2.0rc1 < 2.0 are outdated; 1.0 == 1 is not.
    assert Version("1.9") < Version("1.10") and Version("1.0") == Version("1")
    assert rows == {"alpha": None, "beta": None, "delta": "unparsable_version",
                    "eps": "no_version", "zeta": "no_spec"}
    plan = {r.package: r for r in spec_bump_plan(outdated).collect()}
    assert plan["eps"].reject == "no_version" and plan["eps"].new_spec_text is None
    a = plan["alpha"]
    assert a.new_source_url == "https://dl.example.org/alpha/alpha-1.10.tar.gz"
    assert (a.new_archive, a.old_archive) == ("alpha-1.10.tar.gz", "alpha-1.9.tar.gz")
    assert a.new_spec_text == (
        "Name: alpha\nVersion:   1.10  \nSource0: other\n"
        "Source:  https://dl.example.org/alpha/alpha-%{version}.tar.gz\n")
    b = plan["beta"]
    assert b.new_archive == "beta-2.0.zip"
    assert b.new_spec_text == (
        "Version: 2.0\nSource: https://dl.example.org/b/beta-%{version}.zip?x=1\n"
        "# Version: 2.0rc1 again\n")


def test_versions_sort_as_texts():
    versions = ["0", "0.0.1", "1.dev1", "1.0a1.dev2", "1a1", "1a2", "1a10", "1b1", "1rc1", "1", "1+abc", "1+abc.1",
                "1+2", "1+10", "1.post1.dev1", "1.post1", "1.0.1", "1.9", "1.10", "1.10.1", "2.0rc1", "2", "10",
                "20260101", "1!0.1"]
    assert sorted(versions, key=Version) == versions
    assert sorted(versions, key=sort_text) == versions
    assert sort_text("1.0.0") == sort_text("v1") and sort_text("") is sort_text(None) is sort_text("15-SP6") is None

"""Tasks that partition and prepare raw files are sized by row count."""

from tricurve.runtime import get_sized_session


def read_lines_by_part_file(folder):
    return [path.read_text().splitlines() for path in sorted(folder.rglob("part-*"))]


def test_sized_session_preserves_other_config(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    session = get_sized_session(spark, 1 << 40)
    assert (
        session is not spark
        and session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    )

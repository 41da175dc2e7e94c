import pytest

CLASHING = ["document", "score", "kept", "size", "turn", "component_id", "local_group", "row", "copies", "ids", "spans",
            "of", "target", "lang_pred", "length", "dropped", "signature"]


@pytest.fixture(scope="session")
def rows_of(spark):
    """Builds documents with NULL columns by default and extra columns whose names operators use themselves."""
    columns = "doc_id long, text string, lang string, source string, n_chars long"

    def build(rows):
        full = [tuple(row) + (None,) * (5 - len(row)) + ("x",) * len(CLASHING) for row in rows]
        return spark.createDataFrame(full, columns + "".join(f", `{name}` string" for name in CLASHING))
    return build


@pytest.fixture(scope="session")
def odd_rows(rows_of):
    """Empty, blank, NULL, repeated and very long texts, and letters outside the basic plane."""
    long = " ".join(f"word{i % 997} is {i}" for i in range(60_000))
    return rows_of([(1, None), (2, ""), (3, " \n\t"), (4, long), (5, "short one"), (6, "short one"), (6, "short one"),
                    (7, "𝒳 𝒴 😀", None, "a"), (8, "a  b\x00c ", "en", None), (None, "no number", "en", "b")])

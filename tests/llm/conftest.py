import pytest


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: missing, empty, blank, repeated, accented, very long and full of control characters."""
    phrase = " ".join(f"w{i}" for i in range(30))
    return [None, "", "   \n\t ", "one", "one two three four", phrase, phrase, f"before {phrase} after", phrase.upper(),
            "é ü ß x\x0by\x0cz\x1fq", f"{phrase} {phrase} {phrase}", "same " * 120, "x" * 70_000 + " end",
            "\x00 nul\x00byte " + phrase, " ".join(f"long{i % 977}" for i in range(60_000))]

"""Test corpus builders. All text here is synthetic, including the PII and low-quality samples."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_WORD_PARTS = "ba ce di fo gu ha je ki lo mu na pé ri so tü va the of and".split()

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "words",
    "Score",
    "size",
    "place",
    "length",
    "masked",
    "salt",
    "block",
    "a.b",
    "count",
)


def prose(seed, n_words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_WORD_PARTS, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def junk(seed) -> str:
    return "### ".join(prose(seed).split())


def make_edge_case_documents() -> list[tuple]:
    shared_passage = prose("passage", 60)
    long_text = prose("long", 30_000)
    texts = [prose(n) for n in range(30)] + [junk(n) for n in range(30, 45)]
    texts += [
        None,
        None,
        "",
        " \t\n\x0b\x0c\r",
        "One",
        "ONE",
        "two words",
        "É é\xa0x y\x00z 🙂 ▁mark <s> </s>",
    ]
    texts += [
        prose(1),
        prose(1).upper(),
        prose(2).replace(" ", "\n "),
        prose("near", 900),
        prose("near", 901),
    ]
    texts += [
        f"{prose(n, 20)} {shared_passage}\n{prose(-n, 5)}" for n in range(100, 104)
    ]
    texts += [
        long_text,
        f"{long_text[:90_000]} cut {long_text[90_000:]}",
        "x" * 50_000,
        "1" * 9_000,
        "again " * 5_000,
    ]
    texts += [
        "a line\n\na line\n a line\n \n \na line\r",
        "a  <|endoftext|> b's \n\n c" + " " * 700,
    ]
    texts += [
        f"🙂 {prose(200)} a.b@mail.example 10.0.0.256 192.0.2.007 4111 1111 1111 1111, +1 (555) 010-0199."
    ]
    texts += [
        f"{prose(201)} CC-BY cc by_ccby All\nrights  reserved; general public license{prose(202)}"
    ]
    texts += [f"{prose(203)} {prose('item', 30).upper()}!", prose("short item", 9)]
    rows = list(enumerate(texts))
    return [
        *rows,
        *rows[:3],
        (3, prose(300)),
        (None, prose(4)),
        (None, prose(301)),
        (None, None),
        (-(2**63), prose(5)),
    ]


class Corpus:
    def __init__(self, folder: Path):
        self.path = str(folder)
        self.docs = self.rows("documents", "doc_id", "text")

    @classmethod
    def of(
        cls,
        folder: Path,
        docs: list[tuple],
        labels: list[tuple] = (),
        benchmark_items: list[tuple] = (),
    ) -> "Corpus":
        def write_table(name: str, rows: list[tuple], schema: dict) -> None:
            columns = {
                column: pa.array([row[i] for row in rows], schema[column])
                for i, column in enumerate(schema)
            }
            pq.write_table(pa.table(columns), folder / f"{name}.parquet")

        int_type, string_type = pa.int64(), pa.string()
        rows = [
            (
                *doc,
                ["en", None][n % 2],
                ["a", "b", None][n % 3],
                doc[1] and len(doc[1]) or None,
                *CONFLICTING_COLUMN_NAMES,
            )
            for n, doc in enumerate(docs)
        ]
        base_schema = {
            "doc_id": int_type,
            "text": string_type,
            "lang": string_type,
            "source": string_type,
            "n_chars": int_type,
        }
        write_table(
            "documents",
            rows,
            base_schema | dict.fromkeys(CONFLICTING_COLUMN_NAMES, string_type),
        )
        write_table("labels", labels, {"doc_id": int_type, "quality": pa.int32()})
        write_table(
            "benchmark", benchmark_items, {"item_id": int_type, "text": string_type}
        )
        return cls(folder)

    @classmethod
    def awkward(cls, folder: Path) -> "Corpus":
        labels = [(n, int(n < 30)) for n in range(45)] + [
            (1, 1),
            (2, None),
            (None, 0),
            (999, 0),
        ]
        benchmark_items = [
            (1, prose("item", 30)),
            (1, prose("item", 30)),
            (None, prose("short item", 9)),
            (2, None),
            (3, "?!"),
        ]
        return cls.of(folder, make_edge_case_documents(), labels, benchmark_items)

    def rows(self, table: str, *columns: str) -> list[tuple]:
        return list(
            zip(
                *pq.read_table(f"{self.path}/{table}.parquet", columns=list(columns))
                .to_pydict()
                .values()
            )
        )

import hashlib
import random

from afterhours.llm.chat import format_conversations, parse, read_back

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def made_up_turns():
    """Conversations made up for the test, full of control strings and halves of them."""
    rng = random.Random(6)
    bits = ["<|end|>", "<|turn|>", "<|", "<", "[", "[INST]", "</s>", "\\", "<\\|", "[\\\\I", "é", "日本", "ok", "\n", "|>", "", " "]
    rows = []
    for conv in [*range(40), None]:
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "system", None, "<|says|>"])
            text = None if rng.random() < 0.1 else "".join(rng.choices(bits, k=rng.randrange(12)))
            rows.append((conv, rng.choice([turn, turn, None]), role, text, "x"))
    return rows


def expected(rows):
    result = {}
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: [(v is not None, v if v is not None else 0) for v in r[1:2]]
                     + [(v is not None, (v or "").encode()) for v in r[2:4]])
        said = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        learnt = "".join(r[3] or "" for r in own if r[2] == "assistant")
        result[conv] = (len(own), hashlib.sha256(said.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    return result


def check(spark, rows, **options):
    got = {r.conv_id: tuple(r)[1:5] for r in read_back(format_conversations(spark.createDataFrame(rows, SCHEMA), **options)).collect()}
    assert got == expected(rows)


def test_round_trip_with_control_strings_in_texts(spark):
    check(spark, made_up_turns())


def test_long_conversations_come_in_parts(spark):
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        rows = made_up_turns() + [(7, i, "assistant", f"line {i} " * 5, "x") for i in range(50, 90)]
        assert format_conversations(spark.createDataFrame(rows, SCHEMA), 200).where("part > 0").count()
        check(spark, rows, part_bytes=200)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_template_and_empty_table(spark):
    df = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST]")], "conv_id long, turn long, role string, text string")
    row = format_conversations(df).first()
    assert row.formatted == "<|turn|>user<|says|>hi<|end|><|turn|>assistant<|says|><\\/s>[\\INST]<|end|>"
    assert row.formatted.encode()[row.loss[0]:row.loss[1]] == rb"<\/s>[\INST]"
    assert parse(row.formatted.encode()) == [(b"user", b"hi"), (b"assistant", b"</s>[INST]")]
    assert read_back(format_conversations(df.limit(0))).count() == 0

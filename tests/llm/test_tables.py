import pyarrow as pa

from afterhours.llm.tables import SMALL_BATCH, map_text


def test_text_is_worked_on_in_small_batches(documents):
    # Made-up texts: 64 of 16 kB and one that is longer than a batch.
    docs = documents([(i, "word " * 3277) for i in range(64)] + [(64, "word " * 100_000)]).coalesce(1)

    def sizes(batch):
        return pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.column("text").nbytes])], ["rows", "bytes"])

    made = map_text(docs, sizes, "rows long, bytes long", size=SMALL_BATCH).collect()
    assert sum(r.rows for r in made) == 65
    assert all(r.bytes <= 300_000 or r.rows == 1 for r in made)

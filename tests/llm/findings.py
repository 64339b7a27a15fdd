"""Build the expected audit report row for a document's detected spans."""

import hashlib


def build_report_row(
    doc_id: int, spans: list[tuple[str, int, int]], kinds: list[str]
) -> tuple:
    def serialize_spans(selected_spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in selected_spans)

    counts = [sum(span[0] == kind for span in spans) for kind in kinds]
    digest = hashlib.sha256(
        serialize_spans(span for span in spans if span[0] in kinds).encode()
    ).hexdigest()
    return doc_id, *counts, digest, serialize_spans(spans)

"""DataFrame operators: decoding and landing, windowed means, alerts, node counts,
word counts, topic audits, keyed upserts and order-dependent helpers."""

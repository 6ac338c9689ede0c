"""Raw zone ingestion: message envelopes, publishing, compaction and audits."""

"""Reading and writing: table scans, workbook decoding, versioned publishing, JSON ledger."""

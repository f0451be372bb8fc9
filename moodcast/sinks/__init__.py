"""Writers: partitioned tables, the warehouse table, JSON documents and the failure ledger."""

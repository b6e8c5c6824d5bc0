"""JSON feed ingestion: build requests, fetch them and flatten the stored responses."""

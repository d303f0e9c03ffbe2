"""Output sinks: tables, databases, workbooks, the archive, the quarantine and the audit log."""

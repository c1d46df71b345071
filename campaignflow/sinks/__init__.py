"""Table writes, the consent feed file, the audit log and published run state."""

"""Sources and sinks: stored tables, raw download lines, dated snapshots."""

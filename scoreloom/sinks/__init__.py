"""Output sinks: the result store, reports, sheets, workbooks and logs."""

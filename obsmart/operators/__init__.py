"""DataFrame-to-DataFrame operators over payloads, readings and fetch logs."""

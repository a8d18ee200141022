"""Sources and sinks: named tables, the raw landing layer, clean data and outputs."""

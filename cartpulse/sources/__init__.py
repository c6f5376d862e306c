"""Sources and sinks: declared schemas, landing tables, feeds, report stores."""

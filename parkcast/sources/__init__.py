"""Sources and sinks: landed feed files, the reading log, notifications, history."""

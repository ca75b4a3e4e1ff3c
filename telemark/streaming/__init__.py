"""Result tables that are updated incrementally as telemetry arrives, however late."""

"""Stage progression analysis: dwell time, flow, losses and outcomes."""

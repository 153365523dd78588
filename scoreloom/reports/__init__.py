"""The standard report set: ranked results, batch summary, subject analysis and backlog list."""

"""Batch jobs for a user-supplied LLM: prompt building, inference, response handling and chat."""

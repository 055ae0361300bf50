"""Approximate analytics from sketches and samples, each with a documented error bound."""

"""DataFrame operators of the retail model, grouped by concern."""

"""Text mining: distinctive terms, frequent phrases and similar complaints."""

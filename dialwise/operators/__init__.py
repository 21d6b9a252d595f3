"""DataFrame-to-DataFrame operators of the contact score and its reports."""

"""DataFrame -> DataFrame transforms. None of them triggers an action unless
its docstring says so; the same transform serves batch and streaming input
where the operation allows it."""

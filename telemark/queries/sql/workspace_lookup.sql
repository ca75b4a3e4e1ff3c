SELECT workspace_id, max(workspace_url) AS workspace_url FROM workspaces GROUP BY ALL
